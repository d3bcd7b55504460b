"""Streams read from catalog tables, and the trigger choices of a query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRIGGERS = {
    "available_now": {"availableNow": True},
    "once": {"once": True},
}


def table_stream(spark: SparkSession, table: str) -> DataFrame:
    """Rows appended to a Parquet catalog table, as a stream."""
    return spark.readStream.table(table)


def run_with_trigger(stream: DataFrame, sink: str, checkpoint: str, trigger: str = "available_now",
                     interval: str | None = None) -> None:
    """Append ``stream`` to a Parquet folder under one trigger, then stop.

    ``available_now`` processes everything present in as many micro-batches
    as the source limits allow; ``once`` takes everything in one batch;
    ``interval`` runs micro-batches on a fixed processing-time schedule until
    the input is drained.
    """
    writer = stream.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    if interval:
        query = writer.trigger(processingTime=interval).start()
        query.processAllAvailable()
        query.stop()
    else:
        query = writer.trigger(**TRIGGERS[trigger]).start()
        query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
