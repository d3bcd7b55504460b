"""Low-latency continuous processing for stateless per-row work.

A continuous-trigger query processes each row as it arrives instead of in
micro-batches; the interval is how often progress is checkpointed.  Spark
allows only projections and filters in this mode, and sources such as the
rate source or a message bus (file sources are micro-batch only).
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from ..session import unique_name


def run_continuous(
    spark: SparkSession, stream: DataFrame, seconds: float, checkpoint_interval: str = "1 second"
) -> DataFrame:
    """Run a stateless stream continuously for ``seconds`` into an in-memory table.

    Returns a batch frame over the rows received; the memory sink is meant
    for monitoring and tests, a production query would write to a message
    bus or another continuous-capable sink.
    """
    name = unique_name("continuous")
    query = stream.writeStream.format("memory").queryName(name).trigger(continuous=checkpoint_interval).start()
    try:
        time.sleep(seconds)
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return spark.table(name)


def rate_stream(spark: SparkSession, rows_per_second: int = 100) -> DataFrame:
    """A generated stream of (timestamp, value) rows, for load and latency checks."""
    return spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
