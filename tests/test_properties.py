"""Properties of change capture on generated feeds.

Replaying rows, reordering them or splitting them into batches never changes
the result; type 2 intervals of a key never overlap and at most one is open;
both agree with a direct Python computation.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from retailflow.operators import cdc

from conftest import multiset

rows_strategy = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.integers(0, 8), st.sampled_from(["a", "b", "c", None])),
    min_size=0, max_size=25,
)
SCHEMA = "k int, seq int, v string"
SETTINGS = dict(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _best(values):
    """Greatest value with None lowest."""
    present = [v for v in values if v is not None]
    return max(present) if present else None


def _python_scd2(rows):
    by_key = {}
    for k, s, v in rows:
        by_key.setdefault(k, {}).setdefault(s, []).append(v)
    out = []
    for k, seqs in by_key.items():
        versions = []
        for s in sorted(seqs):
            v = _best(seqs[s])
            if not versions or versions[-1][1] != v:
                versions.append((s, v))
        for i, (s, v) in enumerate(versions):
            end = versions[i + 1][0] if i + 1 < len(versions) else None
            out.append((k, s, v, s, end))
    return out


def _python_scd1(rows):
    latest = {}
    for k, s, v in rows:
        cur = latest.get(k)
        cand = (s, v)
        if cur is None or (cand[0], cand[1] is not None, cand[1] or "") > (cur[0], cur[1] is not None, cur[1] or ""):
            latest[k] = cand
    return [(k, s, v) for k, (s, v) in latest.items()]


@settings(**SETTINGS)
@given(rows=rows_strategy, split=st.integers(0, 25))
def test_scd1_replay_order_and_batches(spark, rows, split):
    df = spark.createDataFrame(rows, SCHEMA)
    full = multiset(cdc.scd1(df, "k", "seq").collect())
    assert full == multiset(_python_scd1(rows))
    replayed = spark.createDataFrame(rows + rows[::-1], SCHEMA)
    assert multiset(cdc.scd1(replayed, "k", "seq").collect()) == full
    first = cdc.scd1(spark.createDataFrame(rows[:split], SCHEMA), "k", "seq")
    merged = cdc.scd1(first.unionByName(spark.createDataFrame(rows[split:], SCHEMA)), "k", "seq")
    assert multiset(merged.collect()) == full


@settings(**SETTINGS)
@given(rows=rows_strategy)
def test_scd2_matches_direct_computation_and_invariants(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = [tuple(r) for r in cdc.scd2(df, "k", "seq", n_chunks=4).collect()]
    assert multiset(got) == multiset(_python_scd2(rows))
    replayed = spark.createDataFrame(rows[::-1] + rows, SCHEMA)
    assert multiset(cdc.scd2(replayed, "k", "seq", n_chunks=3).collect()) == multiset(got)
    per_key = {}
    for k, _, _, start, end in got:
        per_key.setdefault(k, []).append((start, end))
    for spans in per_key.values():
        spans.sort()
        assert sum(1 for _, e in spans if e is None) == 1
        for (s1, e1), (s2, _) in zip(spans, spans[1:]):
            assert e1 == s2 and s1 < s2


@settings(**SETTINGS)
@given(
    values=st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 2)), st.one_of(st.none(), st.integers(0, 5))),
                    min_size=1, max_size=40),
    chunks=st.integers(1, 9),
)
def test_chunked_windows_match_direct_computation(spark, values, chunks):
    from pyspark.sql import functions as F

    from retailflow.operators import windows

    rows = [(i, g, v) for i, (g, v) in enumerate(values)]
    df = spark.createDataFrame(rows, "id int, g int, v int")
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    ranked = {r.id: (r.rn, r.rank, r.dense_rank)
              for r in windows.global_ranks(df, order, F.col("v").desc_nulls_last(), "v", n_chunks=chunks).collect()}

    def key(row):
        return (row[2] is None, -(row[2] or 0), row[0])

    ordered = sorted(rows, key=key)
    distinct = sorted({r[2] for r in rows}, key=lambda v: (v is None, -(v or 0)))
    for pos, r in enumerate(ordered, start=1):
        higher = sum(1 for o in rows if key((0, 0, o[2]))[:2] < key((0, 0, r[2]))[:2])
        assert ranked[r[0]] == (pos, higher + 1, distinct.index(r[2]) + 1)

    running = {r.id: (r.run, r.tot) for r in windows.running_sum(
        df, "v", [F.col("id").asc()], keys=["g"], running_col="run", total_col="tot", n_chunks=chunks).collect()}
    for g in {r[1] for r in rows}:
        members = sorted((r for r in rows if r[1] == g), key=lambda r: r[0])
        acc, seen = 0, False
        total = sum(r[2] for r in members if r[2] is not None) if any(r[2] is not None for r in members) else None
        for r in members:
            if r[2] is not None:
                acc += r[2]
                seen = True
            assert running[r[0]] == ((acc if seen else None), total)
