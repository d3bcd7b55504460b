"""Smaller operators: salting, join strategies, UDFs, SQL forms, streams from tables."""

from __future__ import annotations

import contextlib
import io
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from retailflow.functions import udfs
from retailflow.operators import aggregates, cdc, distribution, joins
from retailflow.plans import orders
from retailflow.sources import tables

from conftest import data_dir, multiset


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_salted_sum_count_equals_plain_group_by(spark):
    # made-up sales where one buyer holds about a third of the rows
    rows = [(42 if i % 3 == 0 else i % 50, float(i % 7) if i % 11 else None) for i in range(3000)]
    df = spark.createDataFrame(rows, "customer_id long, amount double")
    got = aggregates.salted_sum_count(df, ["customer_id"], "amount", buckets=8)
    want = df.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"),
                                         F.avg("amount").alias("mean"))
    assert multiset(got.collect()) == multiset(want.collect())


def test_count_share(spark):
    base = data_dir("sf0.01")
    b = tables.read_table(spark, base, "bank_accounts")
    row = aggregates.count_share(b, F.col("age") > 60).first()
    assert row.total == b.count() and row.matching == b.filter("age > 60").count()


@pytest.mark.parametrize("strategy,marker", [
    ("merge", "SortMergeJoin"), ("shuffle_hash", "ShuffledHashJoin")])
def test_join_strategies(spark, strategy, marker):
    base = data_dir("sf0.01")
    sales = tables.read_table(spark, base, "east_sales").select("product_id", "quantity")
    products = tables.read_table(spark, base, "product_changes").select("product_id", "category").distinct()
    out = joins.join_with(sales, products, "product_id", strategy=strategy)
    assert marker in plan_text(out)
    assert out.count() == sales.join(products, "product_id").count()


def test_unknown_join_strategy_is_refused(spark):
    one = spark.range(1)
    with pytest.raises(ValueError):
        joins.join_with(one, one, "id", strategy="broadcast")


def test_udfs(spark):
    df = spark.createDataFrame([(1.0,), (None,), (26.2,)], "miles double")
    got = df.select(udfs.miles_to_km_udf()("miles").alias("a"), udfs.miles_to_km(F.col("miles")).alias("b")).collect()
    for r in got:
        assert (r.a is None and r.b is None) or abs(r.a - r.b) < 1e-4
    assert dict(df.select(udfs.squared_udf()("miles")).dtypes).popitem()[1] == "string"


def test_partition_profile(spark):
    base = data_dir("sf0.01")
    sales = distribution.repartitioned(tables.read_table(spark, base, "east_sales"), 5)
    prof = distribution.partition_profile(sales).collect()
    assert sum(r.rows for r in prof) == sales.count() and len(prof) == 5
    assert distribution.coalesced(sales, 2).rdd.getNumPartitions() == 2


def test_truncate_deletes_and_column_selection(spark):
    # made-up change feed: key, seq, value, op
    rows = [(1, 1, "a", "u"), (1, 2, "b", "u"), (2, 3, "c", "u"), (0, 4, None, "t"), (2, 5, "d", "u"),
            (3, 6, "e", "u"), (3, 7, None, "d")]
    feed = spark.createDataFrame(rows, "k int, seq int, v string, op string")
    kept = cdc.truncate_before_marker(feed, "seq", F.col("op") == "t")
    assert sorted(r.seq for r in kept.collect()) == [5, 6, 7]
    state = cdc.scd1(kept, "k", "seq", delete_when=F.col("op") == "d", columns=["v"])
    assert [tuple(r) for r in state.collect()] == [(2, 5, "d")]
    hist = cdc.scd2(feed.filter("op != 't'"), "k", "seq", delete_when=F.col("op") == "d")
    per_key = {}
    for r in hist.collect():
        per_key.setdefault(r["k"], []).append((r["__START_AT"], r["__END_AT"]))
    assert per_key[3] == [(6, 7)]
    assert sorted(per_key[1]) == [(1, 2), (2, None)]


def test_null_handling_and_set_ops(spark):
    base = data_dir("odd")
    o = orders.web_orders(spark, base)
    filled = o.fillna({"product_category": "Unknown", "payment_method": "Unknown"})
    assert filled.filter("product_category IS NULL OR payment_method IS NULL").count() == 0
    assert o.dropna(how="any", subset=["order_date"]).filter("order_date IS NULL").count() == 0
    a, b = o.filter("batch_no <= 3"), o.filter("batch_no >= 3")
    assert a.union(b).count() == a.count() + b.count()
    assert multiset(a.unionByName(b.select(*reversed(b.columns))).collect()) == multiset(a.union(b).collect())
    top = o.orderBy(F.desc_nulls_last("price_per_unit"), F.asc("order_id")).limit(5).collect()
    assert [r.price_per_unit for r in top] == sorted([r.price_per_unit for r in top], reverse=True)


def _scd2_by_key_windows(df, track, delete):
    """Type 2 history with plain per-key windows: the straightforward form."""
    from pyspark.sql import Window

    seq = "seq"
    values = [c for c in df.columns if c not in ("k", seq)]
    flag = F.coalesce(delete, F.lit(False)) if delete is not None else F.lit(False)
    r = cdc.one_per_sequence(df, ["k"], seq).withColumn("__del", flag)
    w = Window.partitionBy("k").orderBy(seq)
    opens = F.lag(seq).over(w).isNull()
    for c in (track or values) + ["__del"]:
        opens = opens | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    r = r.withColumn("__open", opens)
    untracked = [c for c in values if c not in (track or values)]
    if untracked:
        r = r.withColumn("__ver", F.sum(F.col("__open").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
        aggs = [F.min(seq).alias(seq), F.max("__del").alias("__del")]
        aggs += [F.min_by(c, seq).alias(c) for c in (track or values)] + [F.max_by(c, seq).alias(c) for c in untracked]
        v = r.groupBy("k", "__ver").agg(*aggs).drop("__ver")
    else:
        v = r.filter("__open")
    v = v.withColumn("__START_AT", F.col(seq)).withColumn("__END_AT", F.lead(seq).over(w)).filter(~F.col("__del"))
    return v.select(*df.columns, "__START_AT", "__END_AT")


@pytest.mark.parametrize("track,with_deletes", [(None, False), (["v"], False), (None, True), (["w"], True)])
def test_chunked_scd2_equals_per_key_windows(spark, track, with_deletes):
    import random

    rng = random.Random(7)
    # made-up change feed: key 1 holds a third of the rows, some keys are null
    rows = []
    for i in range(3000):
        k = 1 if i % 3 == 0 else (None if i % 97 == 0 else i % 40)
        rows.append((k, rng.randint(0, 500), rng.choice(["a", "b", None]), rng.choice(["x", "y"]),
                     rng.choice(["u", "u", "u", "d"])))
    df = spark.createDataFrame(rows, "k long, seq int, v string, w string, op string")
    delete = (F.col("op") == "d") if with_deletes else None
    got = cdc.scd2(df, "k", "seq", track=track, delete_when=delete, n_chunks=16)
    want = _scd2_by_key_windows(df, track, delete)
    assert multiset(got.collect()) == multiset(want.collect())
    hot = got.filter("k = 1").count()
    assert hot > 10


def test_continuous_filter_keeps_only_matching_rows(spark):
    from retailflow.streaming import continuous

    stream = continuous.rate_stream(spark, 50).filter(F.col("value") % 3 == 0).select("timestamp", "value")
    rows = continuous.run_continuous(spark, stream, seconds=4).collect()
    assert rows and all(r.value % 3 == 0 for r in rows)
