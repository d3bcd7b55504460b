"""Joins with a stated strategy.

Spark picks a strategy from the sizes it knows and corrects it at run time.
Stating one helps where a caller knows better, for instance that hashing the
small side spares sorting a wide one.  Broadcasting is left to Spark, which
does it only for sides it has measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .aggregates import HEAVY_SHARE, heavy_keys

STRATEGIES = ("merge", "shuffle_hash")


def join_with(
    left: DataFrame, right: DataFrame, on: str | list[str] | Column, how: str = "inner", strategy: str | None = None
) -> DataFrame:
    """Join, by a strategy that shuffles both sides by key if one is given."""
    if strategy is not None and strategy not in STRATEGIES:
        raise ValueError(f"unknown join strategy {strategy!r}")
    return left.join(right.hint(strategy) if strategy else right, on, how)


def join_spread(
    large: DataFrame, small: DataFrame, key: str, how: str = "inner", parts: int = 32, share: float = HEAVY_SHARE
) -> DataFrame:
    """Join a large table with one that has few rows per key, without a task for a whole heavy key.

    Rows of the large side's heavy keys are dealt over ``parts``, and the small
    side's rows are copied to all parts for those keys only.  Rows go to a part
    by their own values, so a task that is repeated finds the same ones.  The
    small side is hashed, which spares sorting the large one.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"rows of the small side are copied, which {how!r} joins would show")
    heavy = F.col(key).isin(heavy_keys(large, key, share))
    own = F.when(heavy, F.pmod(F.xxhash64(*large.columns), F.lit(parts))).otherwise(F.lit(0))
    copies = F.when(heavy, F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0)))
    dealt = large.withColumn("__part", own.cast("int"))
    copied = small.withColumn("__part", F.explode(copies))
    return dealt.join(copied.hint("shuffle_hash"), [key, "__part"], how).drop("__part").select(
        *large.columns, *([] if how.startswith("left_") else [c for c in small.columns if c != key])
    )
