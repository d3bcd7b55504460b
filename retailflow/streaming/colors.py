"""Streaming counts over the color event feed.

Counts per color, per event-time window (tumbling or sliding), per activity
session and per arriving drop, from a file stream of events.  Each job
takes the streaming frame and folders for its sink and checkpoint, runs to
completion on what is available, and returns a batch frame reading the
sink.

Aggregation state lives in Spark's state store, partitioned by the
grouping key; ``spark.sql.shuffle.partitions`` fixes the state partition
count at the first start of a checkpoint, so set it before the first run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from . import runner

WINDOW = "10 minutes"
SLIDE = "5 minutes"
SESSION_GAP = "5 minutes"
COUNT_SCHEMA = "color string, count bigint"


def _windowed(counts: DataFrame, window_col: str = "window") -> DataFrame:
    return counts.select(
        "color",
        F.col(f"{window_col}.start").alias("window_start"),
        F.col(f"{window_col}.end").alias("window_end"),
        "count",
    )


def color_counts_complete(spark: SparkSession, events: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Running count per exact color text; the sink holds every color after each batch."""
    counts = events.groupBy("color").count()
    runner.run_available(counts, checkpoint, runner.complete_handler(sink), output_mode="complete")
    return runner.read_latest_batch(spark, sink)


def window_counts(events: DataFrame, size: str = WINDOW, slide: str | None = None) -> DataFrame:
    """Counts per color and event-time window ``[start, start + size)``."""
    timed = events.filter(F.col("event_time").isNotNull())
    w = F.window("event_time", size, slide) if slide else F.window("event_time", size)
    return timed.groupBy("color", w.alias("window")).count()


def color_window_counts(
    spark: SparkSession, events: DataFrame, sink: str, checkpoint: str, size: str = WINDOW, slide: str | None = None
) -> DataFrame:
    """Windowed counts kept as state; the complete result is rewritten each batch."""
    runner.run_available(window_counts(events, size, slide), checkpoint, runner.complete_handler(sink), "complete")
    return _windowed(runner.read_latest_batch(spark, sink))


def session_counts(events: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    timed = events.filter(F.col("event_time").isNotNull())
    return timed.groupBy("color", F.session_window("event_time", gap).alias("session")).count()


def color_sessions(spark: SparkSession, events: DataFrame, sink: str, checkpoint: str, gap: str = SESSION_GAP) -> DataFrame:
    """Activity sessions per color: a gap of more than ``gap`` in event time closes one."""
    runner.run_available(session_counts(events, gap), checkpoint, runner.complete_handler(sink), "complete")
    out = runner.read_latest_batch(spark, sink)
    return out.select(
        "color", F.col("session.start").alias("session_start"), F.col("session.end").alias("session_end"), "count"
    )


def drop_counts(batch: DataFrame) -> DataFrame:
    """Counts per (UTC arrival date, color) of one micro-batch."""
    return batch.groupBy(F.to_date("ingested_at").alias("drop_date"), "color").count()


def color_counts_per_drop(
    spark: SparkSession, events: DataFrame, sinks: tuple[str, str], checkpoint: str
) -> DataFrame:
    """Each arriving drop counted on its own and written to two sinks, keyed by batch."""
    handler = runner.batch_folder_handler(*sinks, transform=drop_counts)
    runner.run_available(events, checkpoint, handler, settings=runner.one_wave(spark))
    return runner.read_batch_folders(spark, sinks[0], "drop_date date, color string, count bigint")


def color_counts_update_mode(spark: SparkSession, events: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Update mode: each batch emits only changed colors, upserted into a keyed sink."""
    counts = events.groupBy("color").count()
    handler = runner.batch_folder_handler(sink)
    runner.run_available(counts, checkpoint, handler, output_mode="update", settings=runner.one_wave(spark))
    return runner.latest_per_key_folders(spark, sink, ["color"])


def watermarked_window_counts(events: DataFrame, delay: str = "1 hour", size: str = WINDOW) -> DataFrame:
    """Streaming windowed counts that drop late rows and close windows by watermark."""
    timed = events.filter(F.col("event_time").isNotNull()).withWatermark("event_time", delay)
    return timed.groupBy("color", F.window("event_time", size).alias("window")).count()


def color_window_watermark_stream(
    spark: SparkSession, events: DataFrame, sink: str, checkpoint: str, delay: str = "1 hour"
) -> DataFrame:
    """Append-mode windowed counts: only windows closed by the watermark reach the sink.

    Late rows are judged against the watermark in force for their own
    micro-batch (the greatest event time of earlier batches minus the
    delay).  Spark's default, made for chains of stateful operators, judges
    them one batch later; this query has a single stateful operator, so the
    per-batch rule is restored for its start.
    """
    settings = runner.one_wave(spark) | {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}
    handler = runner.batch_folder_handler(sink)
    runner.run_available(watermarked_window_counts(events, delay), checkpoint, handler, "append", settings=settings)
    return _windowed(runner.read_batch_folders(spark, sink, "color string, window struct<start:timestamp,end:timestamp>, count bigint"))


def watermark_replay(events: DataFrame, drop: Column, delay_seconds: int = 3600, size_seconds: int = 600) -> DataFrame:
    """The closed windows a watermarked stream emits when each drop is one micro-batch.

    Drops are processed in ``drop`` order.  Before a drop's batch the
    watermark is the greatest event time of all earlier drops minus the
    delay; a row is discarded when its window ends at or before that
    watermark.  At the end, windows ending at or before the final watermark
    (greatest event time overall minus the delay) are the ones emitted.

    Computed as one batch job: per-drop maxima form a table with one row
    per drop (bounded by the number of arrival buckets, not by rows), a
    running maximum over it gives each drop's watermark, and a join attaches
    it to the rows.  Useful to backfill or audit what the
    streaming job produced for a given arrival history.
    """
    timed = events.filter(F.col("event_time").isNotNull()).withColumn("__drop", drop)
    per_drop = events.withColumn("__drop", drop).groupBy("__drop").agg(F.max("event_time").alias("__max"))
    before = Window.orderBy("__drop").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_drop.select("__drop", (F.max("__max").over(before) - F.expr(f"INTERVAL {delay_seconds} SECONDS")).alias("__wm"))
    final_wm = events.select(F.max("event_time") - F.expr(f"INTERVAL {delay_seconds} SECONDS")).scalar()
    w = F.window("event_time", f"{size_seconds} seconds")
    rows = timed.withColumn("__w", w).join(marks, "__drop")
    kept = rows.filter(F.col("__wm").isNull() | (F.col("__w.end") > F.col("__wm")))
    counts = kept.groupBy("color", F.col("__w").alias("window")).count()
    return _windowed(counts.filter(F.col("window.end") <= final_wm))
