"""Plan shapes: pushdown, pruning, map-side aggregation, no Python on hot paths."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from retailflow.operators import windows
from retailflow.plans import orders, people, sales, sales_reports

from conftest import data_dir


def plan(df, mode: str | None = None) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode) if mode else df.explain()
    return buf.getvalue()


def test_filter_and_columns_reach_the_scan(spark):
    p = plan(people.bank_high_balance(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(balance), GreaterThan(balance,4000)]" in p
    assert "ReadSchema: struct<account_id:bigint,balance:bigint>" in p


def test_filter_on_aggregate_is_pushed_into_the_scan(spark):
    p = plan(orders.home_decor_monthly(spark, data_dir("sf0.01")))
    assert "EqualTo(product_category,Home Decor)" in p


def test_gold_totals_aggregate_map_side_without_python(spark):
    p = plan(sales.gold_totals_batch(spark, data_dir("sf0.01")))
    assert "partial_sum" in p and "partial_max" in p
    assert "EvalPython" not in p
    assert p.index("partial_sum(total_amt") > 0


def test_global_ranks_run_per_chunk(spark):
    p = plan(orders.price_rank_windows(spark, data_dir("sf0.01")))
    assert "windowspecdefinition(__chunk" in p


def test_running_revenue_splits_hot_buyers(spark):
    p = plan(sales_reports.customer_running_revenue(spark, data_dir("sf0.01")))
    assert "windowspecdefinition(customer_id#" in p and "__chunk" in p
    # Made-up rows, a third of them one buyer's.
    rows = spark.range(60_000).select(F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("buyer"), "id")
    chunks = windows.with_chunks(rows, ["buyer"], [F.col("id").asc()], 9)
    assert chunks.filter("buyer = -1").select(windows.CHUNK).distinct().count() >= 3


def test_registered_python_function_is_vectorized(spark):
    p = plan(people.customer_name_prefix(spark, data_dir("sf0.01")))
    assert "ArrowEvalPython" in p and "BatchEvalPython" not in p
