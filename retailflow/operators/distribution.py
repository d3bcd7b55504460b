"""How rows spread over partitions and files, and changing the spread."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .windows import CHUNK_SUM, chunk_sums, running_sum, with_chunks


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows per partition of ``df`` (``partition``, ``rows``), one aggregate pass."""
    return df.groupBy(F.spark_partition_id().alias("partition")).agg(F.count(F.lit(1)).alias("rows"))


def repartitioned(df: DataFrame, n: int, *keys: str) -> DataFrame:
    """``n`` partitions by a full shuffle (hash of ``keys`` when given)."""
    return df.repartition(n, *keys) if keys else df.repartition(n)


def coalesced(df: DataFrame, n: int) -> DataFrame:
    """At most ``n`` partitions by merging neighbours, without a shuffle."""
    return df.coalesce(n)


def write_limited_files(df: DataFrame, path: str, group: str, order: Sequence[Column], most_rows: int) -> None:
    """Write each group as the fewest files that hold at most ``most_rows`` rows.

    Files lie in folders by group and file number.  Rows are numbered within
    their group over many tasks, so a group may hold any share of them; the
    number of tasks follows from the counts per group.
    """
    rows = with_chunks(df.withColumn("__one", F.lit(1)), [group], order)
    counts = chunk_sums(rows, "__one", [group])
    numbered = running_sum(rows, "__one", order, [group], running_col="__place", sums=counts).drop("__one")
    per_group = counts.groupBy(group).agg(F.sum(CHUNK_SUM).alias("count"))
    files = per_group.agg(F.sum(F.ceil(F.col("count") / most_rows))).first()[0] or 1
    placed = numbered.withColumn("file_no", F.floor((F.col("__place") - 1) / most_rows).cast("int")).drop("__place")
    placed.repartition(int(files), group, "file_no").write.partitionBy(group, "file_no").parquet(path)


def file_report(spark: SparkSession, path: str, *columns: Column) -> DataFrame:
    """One row per file of a Parquet folder: its path, bytes, rows and further aggregates."""
    rows = spark.read.parquet(path).select("*", "_metadata.file_path", "_metadata.file_size")
    return rows.groupBy("file_path", "file_size").agg(F.count("*").alias("rows"), *columns)
