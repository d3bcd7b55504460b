"""Alerts from two live feeds, and profiles of source tables."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from retailflow.plans import profile
from retailflow.sources import tables
from retailflow.streaming import zone_alerts

from conftest import assert_matches_sql, data_dir

SALES = "sales_id long, product_id long, customer_id long, quantity int, price double, created_at timestamp, ingested_at timestamp"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_alerts_match_sql(spark, scale):
    assert_matches_sql(zone_alerts.cross_zone_purchases(spark, data_dir(scale)), zone_alerts.CROSS_ZONE_PURCHASES_SQL, data_dir(scale))


def test_alerts_do_not_depend_on_runs(spark, tmp_path):
    """Made-up sales of few customers, landed day by day with late ones, replays and one from the future."""
    rng, start = random.Random(5), datetime(2025, 1, 1, tzinfo=timezone.utc)
    rows = {"east_sales": [], "west_sales": []}
    for n in range(600):
        made = start + timedelta(minutes=rng.randrange(60 * 24 * 60))
        late = timedelta(days=rng.choice([0, 0, 0, 3, 29, 30, 31]))
        made_up = made + timedelta(days=4000) if n == 9 else made
        rows[rng.choice([*rows])].append((n, 1, rng.choice([None, 1, 1, 2]), 1, 2.0, made_up, made + late))
    columns = tables.schema_of("east_sales")
    frames = {
        name: spark.createDataFrame(part, SALES).withColumnRenamed("price", "price_per_unit").select(
            *[(F.col(f.name) if f.name in SALES + "price_per_unit" else F.lit(None)).cast(f.dataType).alias(f.name) for f in columns]
        ).persist()
        for name, part in rows.items()
    }
    landing = f"{tmp_path}/landing"
    for first, last in ((0, 25), (25, 60), (20, 40), (60, 120)):
        for name, frame in frames.items():
            arrived = frame.filter(F.col("ingested_at").between(start + timedelta(days=first), start + timedelta(days=last)))
            arrived.write.mode("append").parquet(tables.table_path(landing, name))
        got = zone_alerts.watch_zones(spark, landing, f"{tmp_path}/job")
    purchases = [
        (zone, r[2], r[0], r[5]) for zone, name in zone_alerts.FEEDS.items() for r in rows[name]
        if r[2] is not None and r[6] - r[5] <= timedelta(days=30)
    ]
    expected = set()
    for zone, customer, sale, made in purchases:
        times = [t for z, c, _, t in purchases if z != zone and c == customer and timedelta(0) <= made - t <= timedelta(hours=1)]
        if times:
            expected.add((zone, customer, sale, made.timestamp(), max(times).timestamp()))
    micros = got.select("zone", "customer_id", "sales_id", F.unix_micros("created_at") / 1e6, F.unix_micros("other_created_at") / 1e6)
    found = [tuple(r) for r in micros.collect()]
    assert len(expected) > 20 and len(found) == len(expected) and set(found) == expected


def test_profile_counts_values(spark):
    nan = float("nan")
    rows = [
        (None, 0.0, "", [1, None], (1, None)), (None, -0.0, " ", [1, None], (1, None)), (1, nan, "A", [1], None),
        (2, nan, "a", [], (None, None)), (2, nan, None, None, (1, 2)),
    ]
    odd = spark.createDataFrame(rows, "`a.b` int, d double, t string, l array<int>, s struct<x: int, y: int>")
    got = {r.column_name: tuple(r)[2:] for r in profile.table_profile(odd, "odd").collect()}
    assert got == {"a.b": (5, 2, 2, 2), "d": (5, 0, 2, 3), "t": (5, 1, 4, 1), "l": (5, 1, 3, 2), "s": (5, 1, 3, 2)}
    assert {tuple(r)[2:] for r in profile.table_profile(odd.limit(0), "odd").collect()} == {(0, 0, 0, 0)}


def test_source_profile_equals_counting(spark):
    base = data_dir("odd")
    got = {(r[0], r[1]): tuple(r)[2:] for r in profile.source_profile(spark, base).collect()}
    assert len({table for table, _ in got}) == 12
    for (table, column), measures in got.items():
        values = [r[0] for r in tables.read_table(spark, base, table).select(column).collect()] if column in ("customer_id", "region", "items") else None
        if values is not None:
            counts = Counter(map(repr, filter(lambda v: v is not None, values)))
            assert measures == (len(values), len(values) - counts.total(), len(counts), max(counts.values(), default=0))
