"""Streaming jobs over the color event table, as runnable entry points.

Each job streams ``color_events`` from its folder (the table file is
watched through its parent folder), keeps its sink and checkpoint in a
fresh folder under the shared work area, and returns the sink's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import configure, work_dir
from ..sources import tables
from . import colors


def _events(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_table_stream(spark, base, "color_events")


def _dirs(spark: SparkSession, job: str) -> tuple[str, str]:
    root = work_dir(spark, job)
    return f"{root}/sink", f"{root}/checkpoint"


def color_counts_complete(spark: SparkSession, base: str) -> DataFrame:
    configure(spark)
    sink, ckpt = _dirs(spark, "color-counts")
    return colors.color_counts_complete(spark, _events(spark, base), sink, ckpt)


def color_window_tumbling(spark: SparkSession, base: str) -> DataFrame:
    configure(spark)
    sink, ckpt = _dirs(spark, "color-tumbling")
    return colors.color_window_counts(spark, _events(spark, base), sink, ckpt)


def color_window_sliding(spark: SparkSession, base: str) -> DataFrame:
    configure(spark)
    sink, ckpt = _dirs(spark, "color-sliding")
    return colors.color_window_counts(spark, _events(spark, base), sink, ckpt, slide=colors.SLIDE)


def color_sessions(spark: SparkSession, base: str) -> DataFrame:
    configure(spark)
    sink, ckpt = _dirs(spark, "color-sessions")
    return colors.color_sessions(spark, _events(spark, base), sink, ckpt)


def color_window_watermark(spark: SparkSession, base: str) -> DataFrame:
    """Closed ten-minute windows of a stream fed one micro-batch per arrival hour.

    Replays the arrival history of the whole table as one batch job (see
    :func:`colors.watermark_replay`) instead of one micro-batch per hour.
    """
    configure(spark)
    events = tables.read_table(spark, base, "color_events")
    return colors.watermark_replay(events, F.date_trunc("hour", "ingested_at"))
