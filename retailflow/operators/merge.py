"""Upserts and in-place style updates expressed as whole-table rewrites.

Each function takes the current rows of a table and returns the rows it
should hold next; a :class:`~retailflow.operators.snapshots.SnapshotTable`
stores the result as a new version.  Merges are joins on the key, so both
sides shuffle once by key and no side is assumed to fit in memory.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from . import cdc

# The end date of rows that are still in force.
OPEN_END = date(9999, 1, 1)


def update_where(df: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """``UPDATE t SET c = v WHERE p`` as one projection: rows where ``p`` is not true keep their values."""
    hit = F.coalesce(condition, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})


def _key_match(left_keys: Sequence[str], right_keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for lk, rk in zip(left_keys, right_keys):
        cond = cond & (F.col(lk) == F.col(rk))
    return cond


def _all_not_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def upsert(target: DataFrame | None, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace target rows whose key appears in ``source``; insert the rest of ``source``.

    ``source`` should hold at most one row per key.  Null keys never match:
    target rows with a null key are kept and source rows with one are
    inserted.  One anti-join of the target against the source keys, then a
    union.
    """
    if target is None:
        return source
    src_keys = source.select(*[F.col(k).alias(f"__s_{k}") for k in keys])
    kept = target.join(src_keys, _key_match(keys, [f"__s_{k}" for k in keys]), "left_anti")
    return kept.unionByName(source)


def upsert_latest(
    target: DataFrame | None, source: DataFrame, keys: Sequence[str], sequence_by: str,
    tie_break: Sequence[str] | None = None,
) -> DataFrame:
    """Dedup a load to its latest row per key, then merge it into ``target``.

    A load row replaces the target row of its key when the target is not
    newer (the load wins ties); an older load row is ignored; unmatched load
    rows are inserted.  A null key never matches, so each load may insert
    one null-key row.  With no ``target`` the deduplicated load is the table.
    The merge is one full outer join on the key.
    """
    latest = cdc.latest_per_key(source, keys, sequence_by, tie_break)
    if target is None:
        return latest
    cols = latest.columns
    keyed = _all_not_null(keys)
    t = target.filter(keyed).withColumn("__t", F.lit(True))
    s = latest.filter(keyed).select(*[F.col(c).alias(f"__s_{c}") for c in cols], F.lit(True).alias("__s"))
    joined = t.join(s, _key_match(keys, [f"__s_{k}" for k in keys]), "full_outer")
    not_newer = F.coalesce(F.col(sequence_by) <= F.col(f"__s_{sequence_by}"), F.lit(False))
    take_source = F.col("__s").isNotNull() & (F.col("__t").isNull() | not_newer)
    merged = joined.select(*[F.when(take_source, F.col(f"__s_{c}")).otherwise(F.col(c)).alias(c) for c in cols])
    return merged.unionByName(target.filter(~keyed).select(*cols)).unionByName(latest.filter(~keyed))


def settle_upserts(rows: DataFrame, keys: Sequence[str], sequence_by: str | None = None) -> DataFrame:
    """What upserting each load in turn leaves, from all loads' rows at once.

    ``rows`` has the number of its load in ``version`` and one row per key and
    load, as in a :class:`~retailflow.operators.snapshots.ChangeTable`.  The
    newest load wins, or the greatest ``sequence_by`` and among equals the
    newest load.  Rows with a null key never match and all stay.
    """
    keyed = _all_not_null(keys)
    newest = cdc.latest_per_key(rows.filter(keyed), keys, sequence_by or "version", ["version"] if sequence_by else [])
    return newest.unionByName(rows.filter(~keyed))


def dated_additions(
    current: DataFrame | None,
    source: DataFrame,
    keys: Sequence[str],
    sequence_by: str,
    as_of: date,
    compare: Sequence[str] | None = None,
    tie_break: Sequence[str] | None = None,
) -> DataFrame:
    """The rows that one load adds to a date-stamped type 2 history, open from ``as_of``.

    ``current`` holds the open rows of the history so far.  The load is first
    reduced to its latest row per key.  A row is added if its key has no open
    row, or one with a smaller sequence and differing values (null-safe, over
    ``compare``, default every non-key column).  Null keys never match.  Rows
    are only ever added: :func:`settle_dated` closes those that have a successor.
    """
    latest = cdc.latest_per_key(source, keys, sequence_by, tie_break)
    added = latest
    if current is not None:
        compare = compare or [c for c in latest.columns if c not in keys]
        old = current.select(*[F.col(c).alias(f"__c_{c}") for c in {*keys, sequence_by, *compare}])
        same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"__c_{c}")) for c in compare])
        newer = F.coalesce(F.col(f"__c_{sequence_by}") < F.col(sequence_by), F.lit(False))
        # An open row that the load row does not replace keeps it out.
        added = latest.join(old, _key_match(keys, [f"__c_{k}" for k in keys]) & (same | ~newer), "left_anti")
    return added.withColumns({"start_date": F.lit(as_of), "end_date": F.lit(OPEN_END), "is_current": F.lit(True)})


def settle_dated(rows: DataFrame, keys: Sequence[str], sequence_by: str) -> DataFrame:
    """A date-stamped history from the rows that its loads added.

    A row ends on the day on which the next one of its key starts.  Sequences
    grow from row to row of a key, since only newer rows are added.
    """
    keyed = _all_not_null(keys)
    following = F.lead("start_date").over(Window.partitionBy(*keys).orderBy(sequence_by))
    closed = rows.filter(keyed).withColumn("end_date", F.coalesce(following, F.lit(OPEN_END)))
    return closed.withColumn("is_current", F.col("end_date") == OPEN_END).unionByName(rows.filter(~keyed))
