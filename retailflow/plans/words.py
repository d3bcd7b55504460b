"""Token counts over the document corpus, written as text part files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text
from ..session import configure, work_dir
from ..sources import tables


def word_count(spark: SparkSession, base: str) -> DataFrame:
    """Count tokens of every document, write ``word<TAB>count`` lines, read them back."""
    configure(spark)
    path = f"{work_dir(spark, 'word-count')}/counts"
    counts = text.word_count(tables.read_table(spark, base, "documents"))
    counts.select(text.format_count_line(F.col("word"), F.col("count")).alias("value")).write.text(path)
    word, count = text.parse_count_line(F.col("value"))
    return spark.read.text(path).select(word.alias("word"), count.alias("count"))
