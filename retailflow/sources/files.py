"""File sources and sinks: CSV, JSON, text and Parquet, with declared schemas.

Readers take a declared schema wherever the layout is known, so no job pays
an inference pass over the data; sinks keep values exactly (CSV writing
keeps leading and trailing blanks, which Spark trims by default).
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# CSV options under which every value comes back as it was.  Every field is
# quoted and quotes inside are doubled, so blanks, quotes, backslashes and line
# breaks survive; null is written as \N, which tells it from empty text.  The
# one text that cannot be told from null is \N itself.  A file with line breaks
# in its fields is read by one task, so large exports need several files.
CSV_EXACT = {
    "header": "true",
    "quoteAll": "true",
    "escape": '"',
    "nullValue": "\\N",
    "emptyValue": "",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def open_path(path: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system for a path that Spark names, and the path within it.

    For tasks that read parts of files on their own.  Spark writes local paths
    with one slash and calls S3 s3a or s3n.
    """
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", re.sub("^file:/+", "file:///", path)))


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).options(**CSV_EXACT).csv(path)


def read_csv(spark: SparkSession, paths: str | Sequence[str], schema: StructType | str) -> DataFrame:
    """CSV with a header row, typed by a declared schema (no inference)."""
    return spark.read.options(**CSV_EXACT).schema(schema).csv(paths if isinstance(paths, str) else list(paths))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header and types found from the values.

    A column keeps its found type only if that gives every value back as it was
    written, so texts such as 007 or 12.50 stay texts.  Finding and checking the
    types takes two passes over the data.
    """
    found = spark.read.options(**CSV_EXACT).option("inferSchema", "true").csv(path).schema
    text = read_csv(spark, path, StructType([StructField(f.name, StringType()) for f in found]))
    typed = [F.col(f"`{f.name}`").try_cast(f.dataType) for f in found]
    exact = [F.every((t.cast("string") == F.col(f"`{f.name}`")) | F.col(f"`{f.name}`").isNull()) for t, f in zip(typed, found)]
    same = text.agg(*[F.coalesce(e, F.lit(True)).alias(f"c{i}") for i, e in enumerate(exact)]).first()
    return text.select(*[(t if ok else F.col(f"`{f.name}`")).alias(f.name) for t, ok, f in zip(typed, same, found)])


def read_file_list(
    spark: SparkSession, folder: str, names: Sequence[str], schema: StructType | str, suffix: str = ".csv",
    name_col: str = "source_name",
) -> DataFrame:
    """Read a list of named CSV drops in one scan, tagging rows with their name.

    ``names`` are the drop names (``folder/<name><suffix>`` each, a file or a
    folder of part files).  The tag comes from the file-metadata column, so
    one job reads every drop in parallel instead of one job per name.
    """
    paths = [f"{folder.rstrip('/')}/{n}{suffix}" for n in names]
    pattern = "(" + "|".join(re.escape(n) for n in names) + ")" + re.escape(suffix) + "(/|$)"
    df = read_csv(spark, paths, schema)
    return df.withColumn(name_col, F.regexp_extract(F.col("_metadata.file_path"), pattern, 1))


# JSON options under which times keep their microseconds.
JSON_EXACT = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def read_json_lines(spark: SparkSession, path: str, schema: StructType, unreadable: str | None = None) -> DataFrame:
    """One row per line that holds a JSON document.

    With a column name in ``unreadable``, a line that can't be read gives a row
    with the line there and null elsewhere; otherwise such a line is an error.
    """
    reader = spark.read.options(**JSON_EXACT)
    if unreadable is None:
        return reader.schema(schema).option("mode", "FAILFAST").json(path)
    rows = (
        reader.schema(StructType([*schema.fields]).add(unreadable, "string"))
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", unreadable)
        .json(path)
    )
    # Spark keeps what it read before the damage; half an order is worse than none.
    readable = F.col(unreadable).isNull()
    return rows.select(*[F.when(readable, F.col(f.name)).alias(f.name) for f in schema.fields], unreadable)


def read_json_documents(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Whole-file (multi-line) JSON documents; parallel across files only."""
    return spark.read.schema(schema).option("multiLine", "true").json(path)


def write_text_lines(df: DataFrame, path: str, line: F.Column, mode: str = "errorifexists") -> None:
    """Write one text line per row as part files."""
    df.select(line.alias("value")).write.mode(mode).text(path)


def write_partitioned(df: DataFrame, path: str, column: str, mode: str = "errorifexists") -> None:
    """One folder per value of ``column`` (null in its own folder).

    Rows are first gathered by the column, so a folder gets few files; Spark
    sizes the tasks by bytes and splits a value that holds too many rows.
    """
    df.hint("rebalance", column).write.mode(mode).partitionBy(column).parquet(path)


def read_partition(spark: SparkSession, path: str, column: str, value, columns: Sequence[str]) -> DataFrame:
    """Read one value of a partitioned folder; the filter prunes other folders."""
    return spark.read.parquet(path).filter(F.col(column) == F.lit(value)).select(*columns)


def save_with_mode(df: DataFrame, path: str, mode: str) -> bool:
    """Write with a save mode; returns False when ``error`` mode refuses an existing target."""
    try:
        df.write.mode(mode).parquet(path)
        return True
    except AnalysisException:
        if mode in ("error", "errorifexists"):
            return False
        raise
