"""Column masks and row filters: per-viewer views of a table.

These shape what a given viewer sees; they are not a security boundary,
since anyone who can read the underlying files bypasses them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MASK = "*****"
# Members of this group see buyer ids as stored.
UNMASKED_GROUP = "Admin"


def is_member(groups: DataFrame, viewer: str | Column, group: str) -> Column:
    """A scalar subquery: does ``groups`` hold (viewer, group), compared exactly?"""
    viewer_col = viewer if isinstance(viewer, Column) else F.lit(viewer)
    hit = groups.filter((F.col("email") == viewer_col) & (F.col("group_name") == F.lit(group)))
    return hit.select(F.count(F.lit(1)) > 0).scalar()


def mask_column(df: DataFrame, column: str, groups: DataFrame, viewer: str | Column, group: str) -> DataFrame:
    """Replace ``column`` by ``*****`` (even when null) unless the viewer is in ``group``."""
    shown = F.when(is_member(groups, viewer, group), F.col(column)).otherwise(F.lit(MASK))
    return df.withColumn(column, shown)


def row_filter(
    df: DataFrame, column: str, grants: DataFrame, grant_column: str, viewer: str | Column,
    email_column: str = "email",
) -> DataFrame:
    """Rows whose ``column`` equals a value granted to the viewer, compared exactly.

    A left-semi join never repeats a row, whatever the number of matching
    grants, and a null value never matches.  The viewer's grants are
    filtered first, so the join's build side is one viewer's grant list;
    Spark broadcasts it when its measured size is under the threshold.
    """
    viewer_col = viewer if isinstance(viewer, Column) else F.lit(viewer)
    mine = grants.filter(F.col(email_column) == viewer_col).select(F.col(grant_column).alias("__grant"))
    return df.join(mine, df[column] == F.col("__grant"), "left_semi")


def current_user_filter(df: DataFrame, column: str, grants: DataFrame, grant_column: str) -> DataFrame:
    """The same row filter for whoever runs the query (``current_user()``)."""
    return row_filter(df, column, grants, grant_column, F.current_user())


def register_path_view(spark: SparkSession, path: str, name: str) -> str:
    """A stored catalog view over a Parquet path (no data copied), replacing one of that name."""
    quoted = path.replace("`", "``")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{quoted}`")
    return name
