"""Running file streams to completion and writing their micro-batches.

Jobs run a stream with ``trigger(availableNow=True)``: every file present
at start is processed (in as many micro-batches as the source limits allow)
and the query stops, so a scheduled job gets incremental, checkpointed
processing without a long-running cluster.  Restarting with the same
checkpoint resumes after the last committed batch, so a rerun neither
repeats nor loses input.

Sinks written from ``foreachBatch`` are keyed by batch id: a retried
micro-batch overwrites its own folder instead of appending twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BatchHandler = Callable[[DataFrame, int], None]


@contextmanager
def _session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Session settings in force inside the block, and as they were after it."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def one_wave(spark: SparkSession) -> dict[str, str]:
    """Settings for a stream of many small grouped batches: no more shuffle partitions than cores.

    Every batch runs a task for each shuffle partition and commits its state,
    even one without rows, so more partitions only make every batch longer.
    """
    key = "spark.sql.shuffle.partitions"
    return {key: str(min(int(spark.conf.get(key)), spark.sparkContext.defaultParallelism))}


def run_available(
    stream: DataFrame,
    checkpoint: str,
    handler: BatchHandler | None = None,
    output_mode: str = "append",
    sink_path: str | None = None,
    sink_format: str = "parquet",
    settings: dict[str, str] | None = None,
) -> None:
    """Process every available input once, then stop; re-raise a failure.

    ``settings`` hold for this query alone: Spark copies the session's
    settings when a query starts.
    """
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if handler is not None:
        writer = writer.foreachBatch(handler)
    else:
        writer = writer.format(sink_format).option("path", sink_path)
    with _session_settings(stream.sparkSession, settings or {}):
        query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    error = query.exception()
    if error is not None:
        raise error


def complete_handler(path: str) -> BatchHandler:
    """Write each batch's complete result as a new ``batch_id=<id>`` folder.

    The sink is rewritten in full after every micro-batch without deleting
    the previous copy; :func:`read_latest_batch` reads the newest one.
    """
    return batch_folder_handler(path)


def read_latest_batch(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the newest ``batch_id=<id>`` folder of a sink."""
    folders = spark.read.parquet(path)
    newest = folders.select(F.max("batch_id")).scalar()
    return folders.filter(F.col("batch_id") == newest).drop("batch_id")


def batch_folder_handler(*paths: str, transform: Callable[[DataFrame], DataFrame] | None = None) -> BatchHandler:
    """Write each batch (optionally transformed) to ``<path>/batch_id=<id>`` in every sink.

    The batch is computed once and persisted when it goes to several sinks.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        if len(paths) > 1:
            out = out.persist()
        for path in paths:
            out.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        if len(paths) > 1:
            out.unpersist()

    return handle


def read_batch_folders(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All rows written by :func:`batch_folder_handler`, without the batch column."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], schema)
    return df.drop("batch_id")


def latest_per_key_folders(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Read a keyed sink written batch by batch: the newest batch's row per key.

    Each batch folder holds the rows a batch emitted for the keys it
    changed; reading keeps, for every key, the row from the greatest batch
    id, which is the upsert of every batch in order.  Null keys compare
    equal, as in ``GROUP BY``.
    """
    df = spark.read.parquet(path)
    cols = [c for c in df.columns if c != "batch_id"]
    rest = [c for c in cols if c not in keys]
    best = df.groupBy(*keys).agg(F.max(F.struct("batch_id", *rest)).alias("__r"))
    return best.select(*keys, *[F.col(f"__r.{c}").alias(c) for c in rest]).select(*cols)
