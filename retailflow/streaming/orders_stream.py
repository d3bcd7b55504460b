"""Streamed order documents flattened into rows, and incremental CSV order loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans.app_orders import flatten_stream
from ..sources import files, tables
from . import runner
from .ingest import FileIngest


def app_orders_stream_flatten(
    spark: SparkSession, landing: str, archive: str, sink: str, checkpoint: str
) -> DataFrame:
    """Flatten JSON order documents as they land; consumed files move to ``archive``.

    The nested schema is declared (``item_id`` as text), the flattening is
    stateless, and the file sink is append-only with a checkpoint.
    Archiving happens after a batch commits, so the files of the last batch
    stay in place until a later run.
    """
    docs = (
        spark.readStream.schema(tables.schema_of("app_orders"))
        .option("recursiveFileLookup", "true")
        .option("cleanSource", "archive")
        .option("sourceArchiveDir", archive)
        .json(landing)
    )
    runner.run_available(flatten_stream(docs), checkpoint, sink_path=sink, output_mode="append")
    return spark.read.parquet(sink)


def orders_csv_ingest(spark: SparkSession, landing: str, target: str, state: str) -> FileIngest:
    """Loader of CSV order drops with the declared order schema (no inference)."""
    return FileIngest(
        spark, landing, target, state, file_format="csv", on_new_columns="ignore",
        schema=tables.schema_of("web_orders"), options=files.CSV_EXACT,
    )
