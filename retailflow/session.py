"""Session settings and the shared work folder.

Every job that materializes a table, a checkpoint or an export writes under
one shared folder: the folder the cluster names in ``spark.checkpoint.dir``.
On a cluster that setting must point at shared storage (HDFS, S3, ABFS ...),
so executors lost mid-job can be replaced and the files stay readable.  Only
a ``local[...]`` session without the setting gets a private folder created
for it, which is what unit tests use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Runtime SQL settings the jobs rely on.  Timestamps in the retail tables are
# UTC instants and every date or hour bucket in the jobs is a UTC one.
RUNTIME_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs assume (UTC, AQE, skew joins)."""
    for key, value in RUNTIME_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def local_session(app_name: str = "retailflow", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A ``local[...]`` session for tests and single-node runs, UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in RUNTIME_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent a ``local`` session gets a fresh private
    folder; any other master must configure shared storage explicitly.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "reachable from every executor"
            )
        root = tempfile.mkdtemp(prefix="retailflow-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/retailflow/{job}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog-safe unique identifier for tables, views and schemas."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame once under the shared root and read it from there.

    Later steps, and tasks that replace lost ones, read the files instead of
    computing the rows again, so all of them see the same rows.  Spark knows
    the files' size and broadcasts such a table only below its threshold.
    """
    path = f"{work_dir(df.sparkSession, name)}.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
