"""Profiles of source tables: what their columns hold, before anyone builds on them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import configure
from ..sources import tables

SOURCE_TABLES = (
    "east_sales", "west_sales", "customer_updates", "product_changes", "app_orders", "web_orders",
    "shopper_profiles", "bank_accounts", "color_events", "sales_changes", "access_map", "user_groups",
)


def column_profile(df: DataFrame, column: str) -> DataFrame:
    """Rows, nulls, different values and rows of the most frequent value, as one row.

    Values are counted by themselves first, before the shuffle where they
    repeat, so a value that fills most of the column reaches one task as a few
    counts.  Nothing but this column is read.
    """
    counts = df.groupBy(F.col(f"`{column}`").alias("value")).count()
    known = F.col("value").isNotNull()
    measures = {
        "rows": F.sum("count"),
        "nulls": F.sum(F.when(~known, F.col("count"))),
        "distinct_values": F.count_if(known),
        "top_rows": F.max(F.when(known, F.col("count"))),
    }
    return counts.agg(*[F.coalesce(m, F.lit(0)).cast("bigint").alias(name) for name, m in measures.items()])


def table_profile(df: DataFrame, name: str) -> DataFrame:
    """One row per column of a table."""
    parts = [column_profile(df, c).select(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), "*") for c in df.columns]
    return reduce(DataFrame.unionByName, parts)


def source_profile(spark: SparkSession, base: str) -> DataFrame:
    """Missing, different and overly frequent values in every column of the source tables."""
    configure(spark)
    return reduce(DataFrame.unionByName, [table_profile(tables.read_table(spark, base, name), name) for name in SOURCE_TABLES])
