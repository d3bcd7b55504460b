"""Aggregations that stay balanced when one key holds a large share of rows.

Spark already combines ``sum``/``count``/``min``/``max`` per key in every
map task before the shuffle, so for those a hot key costs one partial row
per task.  Salting helps where that map-side combine is not available, for
example when the pre-aggregation is done by a stateful stream, or when a
later operator needs the hot key's partial results spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .windows import running_sum

# A key counts as heavy with more than this share of all rows, so there are at most 50.
HEAVY_SHARE = 0.02


def salt(columns: Sequence[str], buckets: int) -> Column:
    """A bucket in ``[0, buckets)`` from a hash of the row's columns.

    Unlike ``floor(rand() * n)`` the bucket is a function of the row, so a
    task retried after an executor loss puts every row in the same bucket.
    """
    return F.pmod(F.xxhash64(*[F.col(c) for c in columns]), F.lit(buckets)).cast("int")


def salted_sum_count(
    df: DataFrame, keys: Sequence[str], value: str, buckets: int = 32, salt_columns: Sequence[str] | None = None
) -> DataFrame:
    """Per key: ``n`` (rows), ``total`` (sum of ``value``) and ``mean``, in two levels.

    Level one groups by (key, salt), level two by key, carrying sums and
    counts so the mean is exact.
    """
    salt_columns = list(salt_columns or df.columns)
    first = df.withColumn("__salt", salt(salt_columns, buckets)).groupBy(*keys, "__salt").agg(
        F.count(F.lit(1)).alias("__n"), F.sum(value).alias("__s"), F.count(value).alias("__c")
    )
    second = first.groupBy(*keys).agg(
        F.sum("__n").alias("n"), F.sum("__s").alias("total"), F.sum("__c").alias("__c")
    )
    return second.select(*keys, "n", "total", F.try_divide(F.col("total"), F.col("__c")).alias("mean"))


def count_share(df: DataFrame, predicate: Column) -> DataFrame:
    """One row: rows matching ``predicate``, all rows, and the matching percentage."""
    agg = df.agg(F.count_if(F.coalesce(predicate, F.lit(False))).alias("matching"), F.count(F.lit(1)).alias("total"))
    return agg.withColumn("pct", F.try_divide(F.col("matching") * 100.0, F.col("total")))


def heavy_keys(df: DataFrame, key: str, share: float = HEAVY_SHARE) -> list:
    """The keys that hold more than ``share`` of the rows: fewer than ``1 / share`` values."""
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).count()
    total = df.count()
    return [r[0] for r in counts.filter(F.col("count") > F.lit(share * total)).collect()]


def exact_medians(df: DataFrame, key: str, value: str, share: float = HEAVY_SHARE) -> DataFrame:
    """``(key, median)``: the middle value of each key, or the mean of the middle two.

    A median can't be combined from partial medians, so a plain one gathers all
    values of a key in one task.  Here equal values of a key are first counted
    where they lie.  Keys that still hold a large share of the rows are split:
    their counts are summed up in value order over many tasks, and the rows in
    the middle taken.  All other keys are small enough for one task each.
    Null values don't count; keys without any other are left out.
    """
    present = df.filter(F.col(value).isNotNull())
    counted = stored(present.groupBy(key, F.col(value).alias("value")).agg(F.count("*").alias("n")), "value-counts")
    heavy = F.coalesce(F.col(key).isin(heavy_keys(counted, key, share)), F.lit(False))
    light = counted.filter(~heavy).groupBy(key).agg(F.expr("percentile(value, 0.5, n)").alias("median"))
    summed = running_sum(counted.filter(heavy), "n", [F.col("value")], [key], running_col="upto", total_col="total")
    middle = summed.filter("upto >= (total + 1) div 2 and upto - n < total div 2 + 1")
    return light.union(middle.groupBy(key).agg(((F.min("value") + F.max("value")) / 2).cast("double")))
