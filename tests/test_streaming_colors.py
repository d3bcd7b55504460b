"""Streaming color jobs: results equal their reference SQL and the batch replay."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from retailflow.sources import tables
from retailflow.streaming import colors, colors_sql, jobs

from conftest import assert_matches_sql, data_dir, multiset

CASES = [
    (jobs.color_counts_complete, colors_sql.COLOR_COUNTS_SQL),
    (jobs.color_window_tumbling, colors_sql.COLOR_WINDOW_TUMBLING_SQL),
    (jobs.color_window_sliding, colors_sql.COLOR_WINDOW_SLIDING_SQL),
    (jobs.color_sessions, colors_sql.COLOR_SESSIONS_SQL),
    (jobs.color_window_watermark, colors_sql.COLOR_WINDOW_WATERMARK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_color_jobs_match_sql(spark, job, sql, scale):
    assert_matches_sql(job(spark, data_dir(scale)), sql, data_dir(scale))


def _events(spark):
    """Made-up events in five hourly arrival drops, with late and null rows."""
    t0 = datetime(2025, 8, 1, 9, 0)
    rows = []
    eid = 0
    for drop in range(5):
        arrive = t0 + timedelta(hours=drop)
        for k in range(6):
            eid += 1
            et = arrive + timedelta(minutes=7 * k)
            rows.append((eid, ["red", "blue", "Red "][k % 3], et, arrive + timedelta(minutes=1)))
        # a row arriving hours late and a row without event time
        rows.append((eid + 100, "red", t0 - timedelta(hours=3), arrive + timedelta(minutes=2)))
        rows.append((eid + 200, None, None, arrive + timedelta(minutes=3)))
    # an event exactly on a window boundary
    rows.append((999, "blue", datetime(2025, 8, 1, 12, 10), t0 + timedelta(hours=4, minutes=5)))
    return spark.createDataFrame(rows, tables.schema_of("color_events"))


def test_watermark_stream_equals_replay(spark):
    events = _events(spark)
    root = tempfile.mkdtemp(prefix="wm-")
    landing = os.path.join(root, "landing")
    # one file per arrival hour, written in arrival order
    hours = sorted({r[0] for r in events.select(F.date_trunc("hour", "ingested_at")).collect()})
    for i, h in enumerate(hours):
        events.filter(F.date_trunc("hour", "ingested_at") == F.lit(h)).coalesce(1).write.parquet(f"{landing}/d{i:03d}")
    stream = (
        spark.readStream.schema(tables.schema_of("color_events")).option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", 1).parquet(landing)
    )
    got = colors.color_window_watermark_stream(spark, stream, f"{root}/sink", f"{root}/ckpt")
    want = colors.watermark_replay(events, F.date_trunc("hour", "ingested_at"))
    assert multiset(got.collect()) == multiset(want.collect())
    assert got.count() > 0


def test_rerun_adds_nothing(spark):
    base = data_dir("sf0.01")
    root = tempfile.mkdtemp(prefix="rerun-")
    first = colors.color_counts_complete(spark, tables.read_table_stream(spark, base, "color_events"),
                                         f"{root}/sink", f"{root}/ckpt").collect()
    again = colors.color_counts_complete(spark, tables.read_table_stream(spark, base, "color_events"),
                                         f"{root}/sink", f"{root}/ckpt").collect()
    assert multiset(first) == multiset(again)


def _many_partitions(spark, run):
    """Run a job while the session asks for many more shuffle partitions than there are cores."""
    key, cores = "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
    before = spark.conf.get(key)
    spark.conf.set(key, str(3 * cores))
    try:
        rows = run().collect()
        assert spark.conf.get(key) == str(3 * cores)
    finally:
        spark.conf.set(key, before)
    return rows, cores


def _landed(spark, root):
    _events(spark).coalesce(1).write.parquet(f"{root}/landing")
    return spark.readStream.schema(tables.schema_of("color_events")).parquet(f"{root}/landing")


def test_changed_counts_keep_no_more_state_partitions_than_cores(spark):
    root = tempfile.mkdtemp(prefix="update-")
    stream = _landed(spark, root)
    rows, cores = _many_partitions(
        spark, lambda: colors.color_counts_update_mode(spark, stream, f"{root}/sink", f"{root}/ckpt"))
    assert multiset(rows) == multiset(_events(spark).groupBy("color").count().collect())
    state = spark.read.format("state-metadata").load(f"{root}/ckpt")
    assert state.agg(F.max("numPartitions")).first()[0] <= cores


def test_closed_windows_keep_no_more_state_partitions_than_cores(spark):
    root = tempfile.mkdtemp(prefix="closed-")
    stream = _landed(spark, root)
    rows, cores = _many_partitions(
        spark, lambda: colors.color_window_watermark_stream(spark, stream, f"{root}/sink", f"{root}/ckpt"))
    assert multiset(rows) == multiset(colors.watermark_replay(_events(spark), F.lit(0)).collect())
    state = spark.read.format("state-metadata").load(f"{root}/ckpt")
    assert state.agg(F.max("numPartitions")).first()[0] <= cores


def test_drop_counts_are_written_by_no_more_tasks_than_cores(spark):
    root = tempfile.mkdtemp(prefix="drops-")
    sinks = (f"{root}/a", f"{root}/b")
    at = datetime(2025, 8, 1, 9, 0)
    spark.createDataFrame([(i, f"color {i}", at, at) for i in range(500)], tables.schema_of("color_events")).coalesce(
        1).write.parquet(f"{root}/landing")
    stream = spark.readStream.schema(tables.schema_of("color_events")).parquet(f"{root}/landing")
    rows, cores = _many_partitions(spark, lambda: colors.color_counts_per_drop(spark, stream, sinks, f"{root}/ckpt"))
    assert multiset(rows) == multiset((at.date(), f"color {i}", 1) for i in range(500))
    for sink in sinks:
        assert len(spark.read.parquet(sink).inputFiles()) <= cores
