"""Running token counts over a stream of text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text
from . import runner


def token_counts(lines: DataFrame) -> DataFrame:
    """Counts per token of a stream of lines (column ``value``)."""
    return lines.select(F.explode(text.line_tokens(F.col("value"))).alias("word")).groupBy("word").count()


def stream_word_count(spark: SparkSession, landing: str, sink: str, checkpoint: str) -> DataFrame:
    """Process newly landed text files; the sink holds every word's running count."""
    lines = spark.readStream.option("recursiveFileLookup", "true").text(landing)
    runner.run_available(token_counts(lines), checkpoint, runner.complete_handler(sink), output_mode="complete")
    return runner.read_latest_batch(spark, sink)
