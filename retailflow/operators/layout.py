"""File layout jobs: compaction and multi-column clustering for data skipping.

Both rewrite a table into a new folder and then point a catalog table at
it, so readers switch from the old files to the new ones in one metadata
step and the old files stay intact until nobody needs them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql import functions as F

from ..session import unique_name
from ..sources import catalog


FILE_BYTES = 256 << 20


def files_for(df: DataFrame, least: int = 1) -> int:
    """How many files of about 256 MB a frame fills, by the size Spark knows of its sources."""
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return max(least, -(-size // FILE_BYTES))


def register_files(spark: SparkSession, path: str, schema: StructType, root: str) -> str:
    """A catalog table over existing Parquet files at ``path`` (any folder depth)."""
    db = catalog.create_schema(spark, f"{root}/schema.db", "compaction")
    table = f"{db}.{unique_name('t')}"
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(
        f"CREATE TABLE {table} ({cols}) USING parquet "
        f"OPTIONS (recursiveFileLookup 'true') LOCATION '{path}'"
    )
    return table


def compact_table(spark: SparkSession, table: str, target: str, n_files: int | None = None) -> DataFrame:
    """Rewrite ``table`` as at most ``n_files`` files in ``target`` and make that current.

    Without a number it follows from the table's size.
    ``repartition(n)`` gives ``n`` balanced files (a round-robin shuffle, no
    key skew).  Readers switch to the new files with ``ALTER TABLE ... SET
    LOCATION``; the old files are left in place for readers still on them.
    """
    small = spark.table(table)
    small.repartition(n_files or files_for(small)).write.parquet(target)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{target}'")
    spark.catalog.refreshTable(table)
    return spark.table(table)


def interleave_bits(columns: Sequence[Column], bits: int) -> Column:
    """Z-order value: the bits of each integer column interleaved, low bit first."""
    z = F.lit(0).cast("long")
    k = len(columns)
    for b in range(bits):
        for i, c in enumerate(columns):
            bit = F.shiftright(c.cast("long"), b).bitwiseAND(F.lit(1))
            z = z.bitwiseOR(F.shiftleft(bit, b * k + i))
    return z


def zorder(df: DataFrame, columns: Sequence[str], bits: int = 10) -> DataFrame:
    """Add ``__z``: each column cut into 2**bits quantile buckets, bits interleaved.

    Bucket boundaries come from approximate quantiles (one sampling pass;
    a few thousand numbers reach the driver), so the z-value spreads rows
    evenly whatever the value distribution.  Nulls fall in an extra bucket.
    """
    n = 2**bits
    out = df
    bucket_cols = []
    for c in columns:
        numeric = F.col(c).cast("double") if dict(df.dtypes)[c] != "timestamp" else F.unix_micros(c).cast("double")
        out = out.withColumn(f"__n_{c}", numeric)
        disc = QuantileDiscretizer(numBuckets=n, inputCol=f"__n_{c}", outputCol=f"__b_{c}", handleInvalid="keep",
                                   relativeError=1.0 / (4 * n))
        out = disc.fit(out).transform(out)
        bucket_cols.append(F.least(F.col(f"__b_{c}"), F.lit(float(n - 1))))
    out = out.withColumn("__z", interleave_bits(bucket_cols, bits))
    return out.drop(*[f"__n_{c}" for c in columns], *[f"__b_{c}" for c in columns])


def cluster_table(df: DataFrame, path: str, columns: Sequence[str], n_files: int | None = None) -> None:
    """Write ``df`` range-partitioned and sorted by the z-value of ``columns``.

    Without a number of files it follows from the table's size, sixteen at least.
    Each output file then covers a narrow range of every clustering column,
    and Parquet footers record the per-file min and max that let range
    filters skip whole files.
    """
    z = zorder(df, columns)
    z.repartitionByRange(n_files or files_for(df, least=16), "__z").sortWithinPartitions("__z").drop("__z").write.parquet(path)


def file_ranges(spark: SparkSession, path: str, column: str) -> DataFrame:
    """Per data file of a table: the min and max of ``column``."""
    df = spark.read.parquet(path)
    return df.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.min(column).alias("min"), F.max(column).alias("max")
    )
