"""Customer jobs, load-by-load revenue, archives and loads of undeclared or damaged files."""

from __future__ import annotations

import math
import random
import tempfile
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from retailflow.functions.udfs import plain_name_udf
from retailflow.operators import aggregates, distribution, joins, sampling
from retailflow.plans import app_orders, app_orders_sql, customers, revenue, revenue_sql, sales_history, spend_model
from retailflow.plans import customers_sql as cq
from retailflow.plans import sales_history_sql as hq
from retailflow.sources import files, tables

from conftest import assert_matches_sql, data_dir, duck_rows, norm

CASES = [
    (customers.customer_360, cq.CUSTOMER_360_SQL),
    (customers.sales_with_names, cq.SALES_WITH_NAMES_SQL),
    (customers.customer_retention_cohorts, cq.CUSTOMER_RETENTION_COHORTS_SQL),
    (app_orders.products_bought_together, app_orders_sql.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (sales_history.daily_revenue_restatements, hq.DAILY_REVENUE_RESTATEMENTS_SQL),
    (sales_history.sales_archive_manifest, hq.SALES_ARCHIVE_MANIFEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    assert assert_matches_sql(job(spark, data_dir(scale)), sql, data_dir(scale)) > 0


def skewed(spark, n=4000):
    """A third of the rows have one key; some keys and values are null."""
    rng = random.Random(n)
    rows = [(rng.choice([1, None, *range(2, 40)]) if i % 3 else 7, rng.choice([None, rng.randrange(500) / 4]), i) for i in range(n)]
    return rows, spark.createDataFrame(rows, "key int, value double, n long")


def test_medians_of_split_keys(spark):
    rows, df = skewed(spark)
    assert aggregates.heavy_keys(df, "key") == [7] or 7 in aggregates.heavy_keys(df, "key")
    values = {}
    for key, value, _ in rows:
        if value is not None:
            values.setdefault(key, []).append(value)
    expected = {k: (sorted(v)[(len(v) - 1) // 2] + sorted(v)[len(v) // 2]) / 2 for k, v in values.items()}
    for share in (0.02, 0.0001, 1.0):
        assert {r.key: r["median"] for r in aggregates.exact_medians(df, "key", "value", share).collect()} == expected


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_spread_join_equals_a_plain_join(spark, how):
    _, large = skewed(spark)
    small = spark.createDataFrame([(k, f"name {k}") for k in range(0, 30)] + [(7, "again"), (None, "nobody")], "key int, name string")
    spread = joins.join_spread(large, small, "key", how, parts=5)
    plain = large.join(small, "key", how).select(spread.columns)
    assert Counter(map(tuple, spread.collect())) == Counter(map(tuple, plain.collect()))


def test_folds_are_even_and_repeatable(spark, base):
    shoppers = spend_model.training_rows(spark, base).dropDuplicates(["shopper_id"]).withColumn("years", F.floor("length_of_membership"))
    folds = sampling.stratified_folds(shoppers, "years", "shopper_id").select("years", "shopper_id", "fold")
    again = sampling.stratified_folds(shoppers.repartition(7).orderBy(F.rand()), "years", "shopper_id").select(folds.columns)
    assert {*map(tuple, folds.collect())} == {*map(tuple, again.collect())}
    sizes = Counter((r.years, r.fold) for r in folds.collect())
    for years in {y for y, _ in sizes}:
        of_stratum = [sizes[years, fold] for fold in range(1, 6)]
        assert max(of_stratum) - min(of_stratum) <= 1


def test_unseen_shoppers_are_predicted_nearly_as_well(spark, base):
    rows = spend_model.spend_model_validation(spark, base).collect()
    seen = spend_model.spend_residuals(spark, base).agg(F.sqrt(F.avg(F.col("residual") ** 2))).first()[0]
    unseen = math.sqrt(sum(r.shoppers * r.rmse**2 for r in rows) / sum(r.shoppers for r in rows))
    assert len(rows) == 5 and seen <= unseen * 1.02 <= seen * 1.1
    assert all(r.rmse < r.baseline_rmse / 3 for r in rows)


def alike(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return a == b
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[at + (len(a) >= len(b)) :] == b[at + (len(b) >= len(a)) :]


def test_duplicate_groups_match_comparing_all(spark, tmp_path):
    rng = random.Random(9)
    # Made-up names of few letters, so that chains of near names arise.
    made = ["".join(rng.choice("aáB ") for _ in range(rng.randrange(1, 8))) for _ in range(150)] + ["  ", "", None, "Ána  Mo", "ana mo "]
    stamp = "timestamp'2025-07-01'"
    table = spark.createDataFrame(list(enumerate(made)), "customer_id long, customer_name string")
    table = table.selectExpr("customer_id", "customer_name", "'East' AS region", f"{stamp} AS updated_at", f"{stamp} AS ingested_at")
    table.write.parquet(f"{tmp_path}/customer_updates.parquet")

    def plain(name):
        bare = "".join(c for c in unicodedata.normalize("NFD", name or "") if not unicodedata.combining(c)).lower()
        return " ".join(w for w in bare.split(" ") if w)

    assert [r[0] for r in table.orderBy("customer_id").select(F.coalesce(plain_name_udf()("customer_name"), F.lit(""))).collect()] == [*map(plain, made)]
    names, group = {i: plain(n) for i, n in enumerate(made) if plain(n)}, {}
    for i in names:
        if i not in group:
            queue = [i]
            for j in queue:
                group[j] = i
                queue += [k for k in names if k not in group and k not in queue and alike(names[j], names[k])]
    sizes = Counter(group.values())
    found = customers.customer_duplicate_groups(spark, str(tmp_path)).collect()
    assert {(r.customer_id, r.group_id, r.group_size) for r in found} == {(i, g, sizes[g]) for i, g in group.items() if sizes[g] > 1}


def test_archive_files_hold_the_rows(spark, tmp_path):
    rows = spark.range(1000).select("id", F.when(F.col("id") % 7 > 0, F.col("id") % 3).alias("kind"))
    distribution.write_limited_files(rows, f"{tmp_path}/files", "kind", [F.col("id")], 90)
    report = distribution.file_report(spark, f"{tmp_path}/files", F.first("kind").alias("kind")).collect()
    counts = {r.kind: r["count"] for r in rows.groupBy("kind").count().collect()}
    assert max(r.rows for r in report) == 90 and min(r.file_size for r in report) > 0
    assert Counter(r.kind for r in report) == {k: -(-n // 90) for k, n in counts.items()}
    assert Counter(map(tuple, spark.read.parquet(f"{tmp_path}/files").select("id", "kind").collect())) == Counter(map(tuple, rows.collect()))


def test_unreadable_lines_are_set_apart(spark, tmp_path):
    # The damaged lines are made up.
    lines = ['{"order_id":"A","items":[]}', '{"order_id":"B","items":[{"item_id":"x","quantity":1}]', "", "no order", '{"order_id":"Ü\\n1"}']
    (tmp_path / "orders.json").write_text("\n".join(lines))
    intake = app_orders.load_order_lines(spark, str(tmp_path))
    orders = spark.table(intake.orders).orderBy("order_id").collect()
    assert [(o.order_id, o["items"]) for o in orders] == [("A", []), ("Ü\n1", None)]
    assert {r[0] for r in spark.table(intake.quarantine).collect()} == {lines[1], lines[3]}
    assert (intake.n_orders, intake.n_unreadable) == (2, 2)


def test_found_types_keep_the_text(spark, tmp_path):
    rows = [("007", "12.50", 7, "2025-07-01", None), ("010", "3.00", 8, "2025-07-02", ""), (None, None, None, None, "x")]
    files.write_csv(spark.createDataFrame(rows, "code string, price string, n int, day string, note string"), f"{tmp_path}/export")
    found = files.read_csv_inferred(spark, f"{tmp_path}/export")
    assert dict(found.dtypes) == {"code": "string", "price": "string", "n": "int", "day": "date", "note": "string"}
    assert {(r.code, r.price, r.n, r.day and str(r.day), r.note) for r in found.collect()} == {*rows}


def test_channel_revenue_matches_sql(spark, base, tmp_path):
    files.write_csv(tables.read_table(spark, base, "web_orders"), f"{tmp_path}/web")
    docs = tables.read_table(spark, base, "app_orders")
    one_array = docs.agg(F.to_json(F.collect_list(F.struct(*docs.columns)), {"pretty": "true"}).alias("value"))
    one_array.write.text(f"{tmp_path}/app")
    found = revenue.channel_monthly_revenue(spark, base, f"{tmp_path}/web", f"{tmp_path}/app")
    rounded = found.select("month", "channel", "orders", F.round("revenue", 2), F.round("average_order", 6)).collect()
    _, expected = duck_rows(revenue_sql.CHANNEL_MONTHLY_REVENUE_SQL, base)
    assert len(expected) > 6 and {norm(r) for r in rounded} == {norm(r) for r in expected}
