"""Alerts on customers who buy in both store zones within a short time.

Each zone's sales feed is a stream.  Both meet in Spark's state store, under
keys of one group of customers and one stretch of time.  A purchase made
shortly before a stretch is filed there too, so every stretch knows all
purchases that its own can match.  Matches are found by merging both zones in
time order, never pair by pair.

State is dropped once the watermark has passed its stretch: by then a purchase
made in it would have arrived too late to count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..operators import quality
from ..session import configure, work_dir
from ..sources import tables
from . import runner

FEEDS = {"East": "east_sales", "West": "west_sales"}
LOOK_BACK_SECONDS = 3600
LATEST_ARRIVAL_DAYS = 30
# One state holds the sales of this many seconds to one of this many groups of
# customers.  More groups make smaller states, shorter stretches also split the
# sales of one heavy customer.  A started job must keep both numbers.
STRETCH_SECONDS = 24 * 3600
CUSTOMER_GROUPS = 16

FOUND = "zone string, customer_id long, sales_id long, made long, other long"
KEPT = ["customer_id", "zone", "sales_id", "made", "asks", "other"]
STATE = "customer_id array<long>, zone array<string>, sales_id array<long>, made array<long>, asks array<boolean>, other array<long>"
NONE = np.iinfo(np.int64).min


def purchases(sales: DataFrame, zone: str, days: int = LATEST_ARRIVAL_DAYS) -> DataFrame:
    """The valid purchases of a zone that arrived within ``days``, with times in microseconds.

    ``seen`` carries the watermark.  It never runs ahead of the arrival, so a
    sale dated in the future does not make others late.
    """
    known = quality.expect_or_drop(sales, quality.SALES_RULES).filter("customer_id IS NOT NULL AND created_at IS NOT NULL")
    in_time = known.filter(F.col("ingested_at") <= F.col("created_at") + F.make_dt_interval(F.lit(days)))
    return in_time.select(
        F.lit(zone).alias("zone"), "customer_id", "sales_id", F.unix_micros("created_at").alias("made"),
        F.least("created_at", "ingested_at").alias("seen"),
    ).withWatermark("seen", f"{days} days")


def latest_in_other_zone(rows: pd.DataFrame, look_back: int) -> np.ndarray:
    """Per purchase the time of the latest one in another zone, at most ``look_back`` before; else ``NONE``."""
    found = np.full(len(rows), NONE)
    ordered = rows[["customer_id", "zone", "made"]].assign(place=range(len(rows))).sort_values("made")
    for zone in ordered["zone"].unique():
        here = ordered["zone"] == zone
        others = ordered.loc[~here, ["customer_id", "made", "place"]]
        match = pd.merge_asof(ordered[here], others, on="made", by="customer_id", tolerance=look_back, suffixes=("", "_other"))
        match = match.dropna(subset="place_other")
        found[match["place"]] = rows["made"].to_numpy()[match["place_other"].astype(int)]
    return found


def matches(feeds: list[DataFrame], look_back_seconds: int = LOOK_BACK_SECONDS) -> DataFrame:
    """Stream of purchases with an earlier one in another zone; a later, closer match gives a further row."""
    look_back, length = look_back_seconds * 1_000_000, STRETCH_SECONDS * 1_000_000
    rows = feeds[0]
    for feed in feeds[1:]:
        rows = rows.unionByName(feed)
    own, last = [F.expr(f"(made + {ahead}L - pmod(made + {ahead}L, {length}L)) div {length}L") for ahead in (0, look_back)]
    group = F.pmod(F.xxhash64("customer_id"), F.lit(CUSTOMER_GROUPS))
    filed = rows.select("*", group.alias("customers"), own.alias("own"), F.explode(F.sequence(own, last)).alias("stretch"))
    filed = filed.withColumn("asks", F.col("own") == F.col("stretch")).drop("own")

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        stretch = key[1]
        before = [pd.DataFrame(dict(zip(KEPT, state.get, strict=True)))] if state.exists else []
        new = [batch[KEPT[:-1]].assign(other=NONE) for batch in batches]
        # Of equal purchases the first stays: it knows what was reported.
        known = pd.concat(before + new, ignore_index=True).drop_duplicates(KEPT[:-1], ignore_index=True)
        found = latest_in_other_zone(known, look_back)
        report = known["asks"].to_numpy(bool) & (found > known["other"].to_numpy())
        known["other"] = found
        state.update(tuple(known[name].tolist() for name in KEPT))
        state.setTimeoutTimestamp(max(int(stretch + 1) * length // 1000, state.getCurrentWatermarkMs() + 1))
        yield known.loc[report, ["zone", "customer_id", "sales_id", "made", "other"]]

    return filed.groupBy("customers", "stretch").applyInPandasWithState(
        update, FOUND, STATE, "append", GroupStateTimeout.EventTimeTimeout
    )


def watch_zones(spark: SparkSession, landing: str, root: str, max_files: int | None = 1000) -> DataFrame:
    """Read what is new in both feeds below ``landing`` and return all alerts so far.

    ``root`` keeps the alerts and the progress between runs.  An alert is one
    purchase with the time of the latest match, whatever order they arrived in.
    """
    feeds = [purchases(tables.read_table_stream(spark, landing, name, max_files), zone) for zone, name in FEEDS.items()]
    runner.run_available(matches(feeds), f"{root}/_checkpoint", runner.batch_folder_handler(f"{root}/alerts"))
    alerts = spark.read.schema(FOUND).parquet(f"{root}/alerts")
    latest = alerts.groupBy("zone", "customer_id", "sales_id", "made").agg(F.max("other").alias("other"))
    return latest.select(
        "zone", "customer_id", "sales_id",
        F.timestamp_micros("made").alias("created_at"), F.timestamp_micros("other").alias("other_created_at"),
    )


def cross_zone_purchases(spark: SparkSession, base: str) -> DataFrame:
    """Purchases of customers who bought in the other store zone within the hour before."""
    configure(spark)
    return watch_zones(spark, base, work_dir(spark, "zone-alerts"))


CROSS_ZONE_PURCHASES_SQL = """
WITH purchases AS (
  SELECT DISTINCT zone, customer_id, sales_id, created_at
  FROM (SELECT 'East' AS zone, * FROM east_sales UNION ALL BY NAME SELECT 'West' AS zone, * FROM west_sales)
  WHERE sales_id IS NOT NULL AND price_per_unit > 0 AND quantity > 0 AND customer_id IS NOT NULL
    AND ingested_at <= created_at + INTERVAL 30 DAY)
SELECT p.zone, p.customer_id, p.sales_id, timezone('UTC', p.created_at) AS created_at,
       timezone('UTC', max(o.created_at)) AS other_created_at
FROM purchases p JOIN purchases o
  ON o.customer_id = p.customer_id AND o.zone <> p.zone
  AND o.created_at BETWEEN p.created_at - INTERVAL 1 HOUR AND p.created_at
GROUP BY ALL
"""
