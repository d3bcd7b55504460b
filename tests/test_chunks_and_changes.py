"""Chunked windows on tables larger than a partitioning sample, and tables kept as changes."""

from __future__ import annotations

import random
import tempfile
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from retailflow.functions import text
from retailflow.operators import cdc, layout, merge, windows
from retailflow.operators.snapshots import ChangeTable, SnapshotTable
from retailflow.sources import files, tables

from test_plans import plan


@pytest.fixture(scope="module", params=["true", "false"], ids=["reuse", "no-reuse"])
def wide_rows(spark, request):
    """Half a million made-up rows with a column that no window needs."""
    spark.conf.set("spark.sql.exchange.reuse", request.param)
    rows = spark.range(500_000).select(
        (F.col("id") % 1000).alias("k"),
        F.xxhash64("id").alias("seq"),
        (F.xxhash64("id", F.lit(1)) % 3).cast("int").alias("v"),
        F.sha2(F.col("id").cast("string"), 256).alias("note"),
    )
    yield rows
    spark.conf.unset("spark.sql.exchange.reuse")


def same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_running_sum_equals_a_plain_window(wide_rows):
    order = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    got = windows.running_sum(wide_rows, "v", [F.col("seq").asc()], keys=["k"])
    assert same_rows(got.select("seq", "note", "running"), wide_rows.select("seq", "note", F.sum("v").over(order)))


def test_ranks_equal_plain_windows(wide_rows):
    by = F.col("v").desc_nulls_last()
    got = windows.global_ranks(wide_rows, [by, F.col("seq").asc()], by, "v")
    want = wide_rows.select(
        "seq", "note", F.row_number().over(Window.orderBy(by, "seq")), F.rank().over(Window.orderBy(by)), F.dense_rank().over(Window.orderBy(by))
    )
    assert same_rows(got.select("seq", "note", "rn", "rank", "dense_rank"), want)


def test_history_equals_plain_windows(wide_rows):
    got = cdc.scd2(wide_rows, "k", "seq", track=["v"]).select("k", "seq", "v", cdc.END_AT)
    order = Window.partitionBy("k").orderBy("seq")
    opened = wide_rows.withColumn("before", F.lag("v").over(order)).filter("before is null or before <> v")
    assert same_rows(got, opened.select("k", "seq", "v", F.lead("seq").over(order)))


@pytest.fixture
def no_small_tables(spark):
    """Joins as they are planned for tables too large to broadcast."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    yield
    spark.conf.set(setting, before)


# Made-up rows: one key and the null key go over several chunks, some rows have no time.
CROSSING = [(k, None if i % 50 == 0 else i, i // 7 % 3) for k in (None, 1, 2, 3) for i in range(90 if k in (None, 2) else 5)]


def test_history_joins_chunk_borders_without_moving_rows(spark, no_small_tables):
    rows = spark.createDataFrame(CROSSING, "k int, seq int, v int")
    got = cdc.scd2(rows, "k", "seq", n_chunks=9)
    assert "SortMergeJoin" not in plan(got)
    order = Window.partitionBy("k").orderBy("seq")
    opened = cdc.one_per_sequence(rows, ["k"], "seq").withColumn("n", F.row_number().over(order))
    opened = opened.withColumn("before", F.lag("v").over(order)).filter("n = 1 or not before <=> v")
    assert same_rows(got.select("k", "seq", "v", cdc.END_AT), opened.select("k", "seq", "v", F.lead("seq").over(order)))


def test_running_sum_joins_chunk_borders_without_moving_rows(spark, no_small_tables):
    rows = spark.createDataFrame([(k, i, v if i % 4 else None) for i, (k, _, v) in enumerate(CROSSING)], "k int, id int, v int")
    got = windows.running_sum(rows, "v", [F.col("id")], ["k"], n_chunks=9)
    assert "SortMergeJoin" not in plan(got)
    order = Window.partitionBy("k").orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    assert same_rows(got, rows.withColumn("running", F.sum("v").over(order)))


def test_one_settled_load_is_read_as_stored(spark, tmp_path):
    def settle(rows):
        return cdc.scd1(rows, "k", "seq", ["v"])

    table = ChangeTable(spark, f"{tmp_path}/t", settle, max_changes=2, loads_settled=True)
    loads = [[(1, 1, "a"), (None, 1, "b"), (3, None, None)], [(1, 0, "late"), (None, 2, "c")], [(3, 1, "d")]]
    for n, load in enumerate(loads):
        table.change(settle(spark.createDataFrame(load * 2, "k int, seq int, v string")))
        so_far = spark.createDataFrame(sum(loads[: n + 1], []), "k int, seq int, v string")
        assert same_rows(table.read(), settle(so_far))
        assert ("Aggregate" in plan(table.read())) == (n == 1)


def test_change_table_equals_one_reduction(spark):
    def settle(rows):
        return cdc.latest_per_key(rows, "k", "seq")

    table = ChangeTable(spark, tempfile.mkdtemp(prefix="changes-") + "/t", settle, max_changes=3)
    loads = [spark.range(100 * i, 100 * i + 200).select((F.col("id") % 150).alias("k"), F.col("id").alias("seq")) for i in range(6)]
    for load in loads:
        table.change(settle(load))
    seen = loads[0]
    for load in loads[1:]:
        seen = seen.union(load)
    assert same_rows(table.read(), settle(seen))
    assert [r.operation for r in table.log().orderBy("version").collect()].count("base") == 1
    assert spark.read.parquet(table.version_path(1)).count() == 150


def test_dated_history_equals_merging_row_by_row(spark):
    rng = random.Random(3)
    loads = [
        [(rng.choice([None, *range(12)]), rng.choice([None, *range(9)]), rng.choice(["a", "b", None])) for _ in range(15)]
        for _ in range(6)
    ]
    table = ChangeTable(spark, tempfile.mkdtemp(prefix="dated-") + "/t", lambda rows: merge.settle_dated(rows, ["k"], "seq"), max_changes=3)
    expected = []
    for day, rows in enumerate(loads, 1):
        latest = cdc.latest_per_key(spark.createDataFrame(rows, "k int, seq int, v string"), ["k"], "seq")
        current = table.read().filter("is_current") if table.exists() else None
        table.change(merge.dated_additions(current, latest, ["k"], "seq", date(2025, 1, day), compare=["v"]))
        for k, seq, v in map(tuple, latest.collect()):
            old = next((r for r in expected if r["k"] == k is not None and r["end"] == merge.OPEN_END), None)
            if old and not (None not in (old["seq"], seq) and old["seq"] < seq and old["v"] != v):
                continue
            if old:
                old["end"] = date(2025, 1, day)
            expected.append({"k": k, "seq": seq, "v": v, "start": date(2025, 1, day), "end": merge.OPEN_END})
    got = sorted(map(str, (tuple(r) for r in table.read().collect())))
    assert got == sorted(str((*r.values(), r["end"] == merge.OPEN_END)) for r in expected)


def test_versions_are_counted_when_committed(spark):
    table = SnapshotTable(spark, tempfile.mkdtemp(prefix="audit-") + "/t", audit_key="k")
    for rows in ([(1, "a"), (2, "a"), (None, "a")], [(1, "b"), (3, "a"), (4, "a"), (None, "a")]):
        table.commit(spark.createDataFrame(rows, "k int, v string"), "load")
    table.restore(0)
    got = [tuple(r) for r in table.history().orderBy("version").collect()]
    assert got == [(0, "load", 3, 0, 0, 0), (1, "load", 4, 2, 1, 1), (2, "restore 0", 3, 1, 2, 1)]


def test_streams_open_folders_that_the_driver_cannot_see(spark, monkeypatch, base):
    folder = tempfile.mkdtemp(prefix="stream-")
    tables.read_table(spark, base, "color_events").repartition(3).write.parquet(tables.table_path(folder, "color_events"))
    monkeypatch.setattr("os.path.isdir", lambda _: False)
    stream = tables.read_table_stream(spark, folder, "color_events")
    query = stream.writeStream.format("memory").queryName("seen_events").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("seen_events").count() == tables.read_table(spark, base, "color_events").count()
    with pytest.raises(FileNotFoundError):
        tables.read_table_stream(spark, folder, "east_sales")


# Made-up texts with characters that some readers take for line ends or nulls.
ODD_TEXTS = ["", None, "a\nb", "a\r\nb\rc", ' "q" ', "\\", 'a\\"b', ",", "x\u0085y", "x y", "x ", '""', "#c", "null"]


def test_csv_keeps_every_text(spark):
    path = tempfile.mkdtemp(prefix="csv-") + "/t"
    rows = list(enumerate(ODD_TEXTS))
    files.write_csv(spark.createDataFrame(rows, "i int, s string"), path)
    assert sorted(map(tuple, files.read_csv(spark, path, "i int, s string").collect())) == rows


def test_count_lines_keep_every_token(spark):
    rows = spark.createDataFrame([(s, 3) for s in ODD_TEXTS if s is not None and "\n" not in s], "word string, n bigint")
    back = rows.select("word", "n", *text.parse_count_line(text.format_count_line(F.col("word"), F.col("n"))))
    assert all(r[0] == r[2] and r[1] == r[3] for r in back.collect())


def test_one_dominant_value_fills_several_files(spark):
    path = tempfile.mkdtemp(prefix="hot-") + "/t"
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k")
    try:
        rows = spark.range(200_000).select(F.when(F.col("id") % 50 == 0, F.col("id") % 7).otherwise(100).alias("day"), F.xxhash64("id").alias("x"))
        files.write_partitioned(rows, path, "day")
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    written = [f for f in spark.read.parquet(path).inputFiles() if "day=100/" in f]
    assert len(written) > 1


def test_file_counts_follow_the_size(spark, base):
    small = tables.read_table(spark, base, "east_sales")
    assert layout.files_for(small) == 1
    assert layout.files_for(small.crossJoin(small)) > 1


def test_old_versions_keep_rows_without_a_key_once(spark, tmp_path):
    from retailflow.operators.merge import settle_upserts

    table = ChangeTable(spark, f"{tmp_path}/t", lambda rows: settle_upserts(rows, ["id"]), max_changes=3)
    for load in range(8):
        table.change(spark.createDataFrame([(None, load), (1, load)], "id int, n int"))
        loads = range(load + 1)
        last = table.latest_version()
        assert sorted(map(tuple, table.read(last).collect()), key=str) == sorted([(1, load), *[(None, n) for n in loads]], key=str)
