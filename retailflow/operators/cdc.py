"""Change data capture: keep-latest dedup, SCD type 1 and SCD type 2.

A change feed is an append-only frame of rows carrying key columns and a
sequence column (an update time).  The functions here turn a feed into the
state a warehouse table should hold, and they depend only on the multiset of
rows, never on arrival order: replays, late rows and any split into batches
give the same answer.

Design notes for large feeds:

* Keep-latest per key is an aggregate (``max`` of a struct whose first field
  is the sequence), not a window, so Spark computes a partial result in every
  map task before the shuffle.  A key that holds a third of the feed is
  collapsed map-side and never lands whole in one task.
* Type 2 history needs the previous row of each key in sequence order.  The
  feed is first reduced to one row per (key, sequence), then range-partitioned
  on (key, sequence) into chunks; windows run per (key, chunk) and small
  per-chunk summaries carry the previous row and the next version across
  chunk borders, so no key is ever sorted whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .windows import CHUNK, join_on_border, with_chunks

START_AT = "__START_AT"
END_AT = "__END_AT"


def _as_list(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def latest_per_key(
    df: DataFrame,
    keys: str | Sequence[str],
    sequence_by: str | None = None,
    tie_break: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: greatest ``sequence_by``, ties broken by ``tie_break``.

    ``tie_break`` defaults to the remaining columns in table order.  Nulls
    compare lowest everywhere, so a null sequence wins only when the key has
    no other row.  Null keys form one group, as in ``GROUP BY``.  Output
    columns keep the input order.
    """
    keys = _as_list(keys)
    rest = [c for c in df.columns if c not in keys]
    order = ([sequence_by] if sequence_by else []) + list(
        tie_break if tie_break is not None else [c for c in rest if c != sequence_by]
    )
    order = [c for c in order if c not in keys]
    packed = order + [c for c in rest if c not in order]
    best = df.groupBy(*keys).agg(F.max(F.struct(*packed)).alias("__best"))
    return best.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in packed]).select(*df.columns)


def one_per_sequence(
    df: DataFrame, keys: Sequence[str], sequence_by: str, tie_break: Sequence[str] | None = None
) -> DataFrame:
    """Reduce a feed to one row per (key, sequence value) by ``tie_break``."""
    return latest_per_key(df, list(keys) + [sequence_by], None, tie_break)


def scd1(
    df: DataFrame,
    keys: str | Sequence[str],
    sequence_by: str,
    tie_break: Sequence[str] | None = None,
    delete_when: Column | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Type 1 state: the latest row per key.

    ``delete_when`` marks delete changes: a key whose latest change is a
    delete is absent; a later change brings it back.  ``columns`` selects the
    output columns (keys and sequence are always kept).
    """
    keys = _as_list(keys)
    latest = latest_per_key(df, keys, sequence_by, tie_break)
    if delete_when is not None:
        latest = latest.filter(~F.coalesce(delete_when, F.lit(False)))
    if columns is not None:
        keep = keys + [c for c in columns if c not in keys]
        if sequence_by not in keep:
            keep.append(sequence_by)
        latest = latest.select(*[c for c in df.columns if c in keep])
    return latest


def scd1_ignore_nulls(
    df: DataFrame,
    keys: str | Sequence[str],
    sequence_by: str,
    tie_break: Sequence[str] | None = None,
) -> DataFrame:
    """Type 1 state where a null in a change keeps the earlier value.

    Each column takes the value of the latest row, by sequence, in which it
    is not null.  The sequence column itself is the greatest.  Computed as
    one aggregate of per-column ``max(struct(sequence, value))`` so every
    column is reduced map-side.
    """
    keys = _as_list(keys)
    dedup = one_per_sequence(df, keys, sequence_by, tie_break)
    values = [c for c in df.columns if c not in keys and c != sequence_by]
    aggs = [F.max(sequence_by).alias(sequence_by)]
    for c in values:
        aggs.append(
            F.max(F.when(F.col(c).isNotNull(), F.struct(F.col(sequence_by).alias("s"), F.col(c).alias("v"))))
            .getField("v")
            .alias(c)
        )
    return dedup.groupBy(*keys).agg(*aggs).select(*df.columns)


def truncate_before_marker(df: DataFrame, sequence_by: str, truncate_when: Column) -> DataFrame:
    """Drop every change at or before the latest truncate marker, and the markers.

    The greatest marker sequence is a scalar subquery, evaluated once.
    """
    cut = df.filter(F.coalesce(truncate_when, F.lit(False))).select(F.max(sequence_by)).scalar()
    return df.filter(cut.isNull() | (F.col(sequence_by) > cut))


def _next_in_key(rows: DataFrame, keys: list[str], sequence_by: str) -> DataFrame:
    """Rows tagged with ``__next``: the next row's sequence within the same key.

    Rows carry their range chunk; the next row is found inside the chunk, or
    else is the first row of the next chunk that has rows, if its key is the same.
    """
    local = Window.partitionBy(*keys, CHUNK).orderBy(sequence_by)
    firsts = rows.groupBy(CHUNK).agg(F.min(F.struct(*keys, F.col(sequence_by).alias("__next_chunk"))).alias("__first"))
    firsts = _beside(firsts, F.lead("__first"), keys, "__next_chunk")
    tagged = rows.withColumn("__next_local", F.lead(sequence_by).over(local))
    joined = join_on_border(tagged, firsts, keys)
    return joined.withColumn("__next", F.coalesce("__next_local", "__next_chunk")).drop("__next_local", "__next_chunk")


def _beside(borders: DataFrame, neighbour: Column, keys: list[str], value: str) -> DataFrame:
    """Per chunk, the keys and the value of a row at the border of the chunk beside it.

    ``borders`` has one row per chunk, so one task puts them in order.
    """
    found = borders.select(CHUNK, neighbour.over(Window.orderBy(CHUNK)).alias("__row")).filter("__row IS NOT NULL")
    return found.select(CHUNK, *[F.col("__row").getField(c).alias(c) for c in [*keys, value]])


def scd2(
    df: DataFrame,
    keys: str | Sequence[str],
    sequence_by: str,
    track: Sequence[str] | None = None,
    tie_break: Sequence[str] | None = None,
    delete_when: Column | None = None,
    n_chunks: int | None = None,
) -> DataFrame:
    """Type 2 history: one row per version with ``[__START_AT, __END_AT)``.

    The feed is reduced to one row per (key, sequence).  In sequence order a
    row opens a new version when any tracked column differs null-safely from
    the previous kept row; otherwise it adds nothing.  ``track`` defaults to
    every column except keys and sequence.  Untracked columns take their
    latest value within the version.  ``__START_AT`` and the sequence column
    hold the opening row's sequence; ``__END_AT`` is the next version's
    start, null for the current version.  ``delete_when`` marks changes that
    close the open version without opening another.

    The rows are range-partitioned on (key, sequence) into chunks, so a key
    with a large share of all changes is spread over several tasks.  The
    previous row of a chunk's first row is the last row of the key's
    previous chunk, and a chunk's last version ends where the key's next
    chunk with a version begins.  Only the key at a chunk's border can go on
    in the next one, so both come from summaries of one row per chunk.
    """
    keys = _as_list(keys)
    values = [c for c in df.columns if c not in keys and c != sequence_by]
    track = list(track) if track is not None else values
    is_delete = F.coalesce(delete_when, F.lit(False)) if delete_when is not None else F.lit(False)
    rows = one_per_sequence(df, keys, sequence_by, tie_break).withColumn("__del", is_delete)
    compared = track + ["__del"]

    rows = with_chunks(rows, keys, [F.col(sequence_by).asc()], n_chunks)
    local = Window.partitionBy(*keys, CHUNK).orderBy(sequence_by)
    rows = rows.withColumn("__pos", F.row_number().over(local))
    for c in compared:
        rows = rows.withColumn(f"__p_{c}", F.lag(c).over(local))
    ends = F.max_by(F.struct(*keys, F.struct(*compared).alias("__prev")), F.struct(*keys, sequence_by))
    last = _beside(rows.groupBy(CHUNK).agg(ends.alias("__last")), F.lag("__last"), keys, "__prev")
    rows = join_on_border(rows, last, keys)

    inside = F.col("__pos") > 1
    opens = ~(inside | F.col("__prev").isNotNull())
    for c in compared:
        prev = F.when(inside, F.col(f"__p_{c}")).otherwise(F.col("__prev").getField(c))
        opens = opens | ~F.col(c).eqNullSafe(prev)
    rows = rows.withColumn("__open", opens).drop("__pos", "__prev", *[f"__p_{c}" for c in compared])

    untracked = [c for c in values if c not in track]
    if untracked:
        # version number = running count of opening rows within the key
        counts = rows.groupBy(*keys, CHUNK).agg(F.sum(F.col("__open").cast("long")).alias("__opens"))
        before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
        counts = counts.select(*keys, CHUNK, F.sum("__opens").over(before).alias("__base")).filter("__base IS NOT NULL")
        rows = join_on_border(rows, counts, keys)
        upto = local.rowsBetween(Window.unboundedPreceding, 0)
        rows = rows.withColumn("__ver", F.coalesce("__base", F.lit(0)) + F.sum(F.col("__open").cast("long")).over(upto))
        aggs = [F.min(sequence_by).alias(sequence_by), F.max("__del").alias("__del"), F.min(CHUNK).alias(CHUNK)]
        aggs += [F.min_by(c, sequence_by).alias(c) for c in track]
        aggs += [F.max_by(c, sequence_by).alias(c) for c in untracked]
        versions = rows.groupBy(*keys, "__ver").agg(*aggs).drop("__ver")
    else:
        versions = rows.filter("__open")

    out = _next_in_key(versions, keys, sequence_by)
    out = out.withColumn(START_AT, F.col(sequence_by)).withColumn(END_AT, F.col("__next"))
    out = out.filter(~F.col("__del"))
    return out.select(*df.columns, START_AT, END_AT)


def current_rows(history: DataFrame) -> DataFrame:
    """The open version of every key of a type 2 history."""
    return history.filter(F.col(END_AT).isNull())
