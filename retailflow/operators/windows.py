"""Ordered window results that stay parallel for global orders and hot keys.

``row_number() OVER (ORDER BY ...)`` with no ``PARTITION BY`` moves every
row to one task, and a partitioned window sends a whole hot key to one task.
The functions here keep the same results but split the work:

1. ``repartitionByRange`` cuts the ordering (group keys first, then the
   order) into contiguous chunks of similar size and numbers them; a tie or a
   hot group may span chunks.  Borders come from a sample, which another plan
   over the same rows may draw differently, so the numbered rows are stored
   once and every later step reads them.
2. The window runs inside each chunk (a window partitioned by group and
   chunk), so each task sorts one chunk.
3. Per-chunk summaries (row counts, sums, boundary values) form a table with
   at most one row per (group, chunk).  A window over that small table turns
   them into offsets, which are joined back and added to the local results.

For a global order the summary table has one row per chunk, a size fixed by
the chunk count, so it is broadcast.  So is what groups bring over the borders
of chunks, as only one group can cross each.  Totals of grouped orders have at
most ``groups + chunks`` rows and are joined on (group, chunk), which spreads a
hot group over all its chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored

CHUNK = "__chunk"
CHUNK_SUM = "__chunk_sum"


def _chunks(df: DataFrame, n: int | None) -> int:
    if n:
        return n
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_chunks(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int | None = None) -> DataFrame:
    """The rows, stored with the number of their range of (keys, order)."""
    sort_keys = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    return stored(df.repartitionByRange(_chunks(df, n), *sort_keys).withColumn(CHUNK, F.spark_partition_id()), "chunks")


def join_on_border(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Attach what a group brings over a chunk's border to its rows; keys compare null-safely.

    Chunks are ranges, so no more than one group goes on from a chunk to later
    ones.  ``right`` holds such groups only, at most one row per chunk, and is
    broadcast whatever the size of ``left``.
    """
    values = [c for c in right.columns if c not in (CHUNK, *keys)]
    border = right.select(F.col(CHUNK).alias("__at"), F.struct(*keys).alias("__group"), F.struct(*values).alias("__brought"))
    same = F.col("__group").eqNullSafe(F.struct(*keys))
    joined = left.join(F.broadcast(border), F.col(CHUNK) == F.col("__at"), "left")
    brought = {c: F.when(same, F.col("__brought").getField(c)) for c in values}
    return joined.withColumns(brought).drop("__at", "__group", "__brought")


def _join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], broadcast: bool) -> DataFrame:
    """Join per-chunk offsets back; group keys compare null-safely."""
    renamed = right.withColumnRenamed(CHUNK, "__r_chunk")
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = F.col(CHUNK) == F.col("__r_chunk")
    for k in keys:
        cond = cond & left[k].eqNullSafe(F.col(f"__r_{k}"))
    side = F.broadcast(renamed) if broadcast else renamed
    return left.join(side, cond).drop("__r_chunk", *[f"__r_{k}" for k in keys])


def chunk_sums(chunked: DataFrame, value: str, keys: Sequence[str]) -> DataFrame:
    """The sum of ``value`` per group and chunk, as :func:`running_sum` takes it, stored."""
    return stored(chunked.groupBy(*keys, CHUNK).agg(F.sum(value).alias(CHUNK_SUM)), "chunk-sums")


def running_sum(
    df: DataFrame,
    value: str,
    order: Sequence[Column],
    keys: Sequence[str] = (),
    running_col: str = "running",
    total_col: str | None = None,
    n_chunks: int | None = None,
    sums: DataFrame | None = None,
) -> DataFrame:
    """Row-by-row running sum of ``value`` per group of ``keys`` in ``order``.

    Equivalent to ``sum(value) OVER (PARTITION BY keys ORDER BY order ROWS
    BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)``; ``total_col`` adds the
    whole-group sum.  Null keys form one group; null values add nothing.

    A caller that needs the groups' sums beforehand gives rows from
    :func:`with_chunks` and their :func:`chunk_sums`, so neither is made twice.
    """
    keys = list(keys)
    chunked = df if sums is not None else with_chunks(df, keys, order, n_chunks)
    local_w = Window.partitionBy(*keys, CHUNK).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = chunked.withColumn("__local", F.sum(value).over(local_w))

    stats = sums if sums is not None else chunked.groupBy(*keys, CHUNK).agg(F.sum(value).alias(CHUNK_SUM))
    prior = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("__offset", F.sum(CHUNK_SUM).over(prior))
    if total_col:
        stats = stats.withColumn("__total", F.sum(CHUNK_SUM).over(Window.partitionBy(*keys)))
    stats = stats.drop(CHUNK_SUM)

    if keys and not total_col:
        out = join_on_border(local, stats.filter("__offset IS NOT NULL"), keys)
    else:
        out = _join_on(local, stats, keys, broadcast=not keys)
    result_type = df.schema[value].dataType
    # Null values add nothing: a chunk whose rows so far are all null carries
    # the earlier chunks' sum; the result is null only when nothing was summed.
    running = F.coalesce(F.col("__local"), F.lit(0)) + F.coalesce(F.col("__offset"), F.lit(0))
    out = out.withColumn(running_col, F.when(F.col("__local").isNotNull() | F.col("__offset").isNotNull(), running))
    cast_to = _sum_type(result_type)
    if cast_to:
        out = out.withColumn(running_col, F.col(running_col).cast(cast_to))
    if total_col:
        out = out.withColumn(total_col, F.col("__total").cast(cast_to) if cast_to else F.col("__total"))
    return out.drop("__local", "__offset", "__total", CHUNK)


def _sum_type(dt) -> str | None:
    """The type ``sum`` gives for ``dt`` (decimals widen by 10 digits)."""
    from pyspark.sql.types import DecimalType

    if isinstance(dt, DecimalType):
        return f"decimal({min(38, dt.precision + 10)},{dt.scale})"
    return None


def global_ranks(
    df: DataFrame,
    order: Sequence[Column],
    rank_by: Column,
    rank_value: str,
    row_number_col: str = "rn",
    rank_col: str = "rank",
    dense_rank_col: str = "dense_rank",
    n_chunks: int | None = None,
) -> DataFrame:
    """``row_number``, ``rank`` and ``dense_rank`` over one global order.

    ``order`` is the full ordering (its first entry is ``rank_by``, the
    ranking expression over column ``rank_value``); ``rank`` and
    ``dense_rank`` count ties on ``rank_value`` only.  A tie may span
    chunks: each chunk's first and last ``rank_value`` and the number of rows
    tied at its end let the offsets subtract the tied rows of earlier chunks.
    """
    chunked = with_chunks(df, [], order, n_chunks)
    w_rows = Window.partitionBy(CHUNK).orderBy(*order)
    w_rank = Window.partitionBy(CHUNK).orderBy(rank_by)
    local = (
        chunked.withColumn("__rn", F.row_number().over(w_rows))
        .withColumn("__rk", F.rank().over(w_rank))
        .withColumn("__dr", F.dense_rank().over(w_rank))
    )
    v = F.col(rank_value)
    stats = local.groupBy(CHUNK).agg(
        F.count(F.lit(1)).alias("__n"),
        F.min_by(v, "__rn").alias("__first"),
        F.max_by(v, "__rn").alias("__last"),
        F.max("__dr").alias("__distinct"),
        F.max("__rk").alias("__last_rank"),
    )
    stats = stats.withColumn("__n_last", F.col("__n") - F.col("__last_rank") + 1)
    w = Window.orderBy(CHUNK)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    stats = (
        stats.withColumn(
            "__dup",
            F.when(F.lag(CHUNK).over(w).isNull(), F.lit(0))
            .otherwise(F.lag("__last").over(w).eqNullSafe(F.col("__first")).cast("long")),
        )
        .withColumn("__rows_before", F.coalesce(F.sum("__n").over(before), F.lit(0)))
        .withColumn("__distinct_before", F.coalesce(F.sum(F.col("__distinct") - F.col("__dup")).over(before), F.lit(0)))
    )
    stats = stats.join(_tied_before(stats), CHUNK)
    stats = stats.select(CHUNK, "__first", "__rows_before", "__distinct_before", "__dup", "__tied_before")
    out = _join_on(local, stats, [], broadcast=True)
    at_first = v.eqNullSafe(F.col("__first"))
    out = (
        out.withColumn(row_number_col, (F.col("__rn") + F.col("__rows_before")).cast("int"))
        .withColumn(
            rank_col,
            (F.col("__rk") + F.col("__rows_before") - F.when(at_first, F.col("__tied_before")).otherwise(0)).cast("int"),
        )
        .withColumn(dense_rank_col, (F.col("__dr") + F.col("__distinct_before") - F.col("__dup")).cast("int"))
    )
    return out.drop("__rn", "__rk", "__dr", "__first", "__rows_before", "__distinct_before", "__dup", "__tied_before", CHUNK)


def _tied_before(stats: DataFrame) -> DataFrame:
    """Per chunk, the rows of earlier chunks equal to the chunk's first value.

    An earlier chunk holding that value must end with it, so the count is the
    sum of ``__n_last`` over earlier chunks whose last value equals it.  Each
    chunk contributes a (last value, rows tied at the end) event and asks a
    (first value) query; a running sum partitioned by value, with queries
    ordered before the contribution of their own chunk, answers every query.
    The table has two rows per chunk.
    """
    events = stats.select(
        CHUNK, F.col("__last").alias("__v"), F.col("__n_last").alias("__w"), F.lit(1).alias("__kind")
    ).unionByName(stats.select(CHUNK, F.col("__first").alias("__v"), F.lit(0).cast("long").alias("__w"), F.lit(0).alias("__kind")))
    w = Window.partitionBy("__v").orderBy(CHUNK, "__kind").rowsBetween(Window.unboundedPreceding, 0)
    answered = events.withColumn("__tied_before", F.sum("__w").over(w))
    return answered.filter(F.col("__kind") == 0).select(CHUNK, "__tied_before")
