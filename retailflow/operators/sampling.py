"""Repeatable random splits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .windows import running_sum


def stratified_folds(df: DataFrame, stratum: str, key: str, folds: int = 5, seed: int = 7) -> DataFrame:
    """Add ``fold``, 1 to ``folds``, so that each stratum is spread evenly.

    Rows of a stratum are put in an order given by a hash of their key and
    dealt in turn, so fold sizes differ by at most one.  Nothing depends on
    where rows lie or on the task that reads them, as it would with ``rand()``.
    Keys are unique.
    """
    order = [F.xxhash64(F.lit(seed), F.col(key)), F.col(key)]
    dealt = running_sum(df.withColumn("__one", F.lit(1)), "__one", order, [stratum], running_col="__place")
    return dealt.withColumn("fold", ((F.col("__place") - 1) % folds + 1).cast("int")).drop("__one", "__place")
