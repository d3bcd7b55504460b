"""Named quality rules on rows the tests build."""

from __future__ import annotations

from retailflow.operators import quality

SCHEMA = "sales_id long, quantity int, price_per_unit decimal(10,2)"
ROWS = [
    (1, 2, 5.00),      # passes
    (None, 2, 5.00),   # no id
    (3, 0, None),      # zero quantity, missing price
    (4, None, -1.00),  # missing quantity, negative price
    (None, -1, 0.00),  # fails all three
]


def _frame(spark):
    from decimal import Decimal

    rows = [(a, b, None if c is None else Decimal(str(c))) for a, b, c in ROWS]
    return spark.createDataFrame(rows, SCHEMA)


def test_quarantine_lists_failures_in_rule_order(spark):
    kept, bad = quality.quarantine(_frame(spark), quality.SALES_RULES)
    assert [r.sales_id for r in kept.collect()] == [1]
    got = {r.sales_id: r.failed_rules for r in bad.collect() if r.sales_id is not None}
    assert got == {3: ["valid_price", "valid_quanity"], 4: ["valid_price", "valid_quanity"]}
    nulls = sorted(len(r.failed_rules) for r in bad.collect() if r.sales_id is None)
    assert nulls == [1, 3]
    assert kept.count() + bad.count() == len(ROWS)


def test_expect_or_drop_and_counts(spark):
    df = _frame(spark)
    assert quality.expect_or_drop(df, quality.SALES_RULES).count() == 1
    counts = {r.rule: (r.failed, r.checked) for r in quality.failure_counts(df, quality.SALES_RULES).collect()}
    assert counts == {"valid_id": (2, 5), "valid_price": (3, 5), "valid_quanity": (3, 5)}


def test_observed_failures_fill_in_on_write(spark, tmp_path):
    observed, obs = quality.observe_failures(_frame(spark), quality.SALES_RULES)
    observed.write.parquet(str(tmp_path / "out"))
    assert obs.get == {"rows": 5, "valid_id": 2, "valid_price": 3, "valid_quanity": 3}
