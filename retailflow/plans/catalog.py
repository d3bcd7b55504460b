"""Product catalog maintenance: upserts, dated history, cleaning, clones.

Each job splits the product change log into loads by arrival time
(``ingested_at`` before or after a cut-off) and applies them in order to a
stored table, the way a nightly job applies each day's file.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cdc, merge
from ..operators.snapshots import ChangeTable, SnapshotTable
from ..session import configure, work_dir
from ..sources import catalog as cat
from ..sources import tables
from . import sales

CUTOFF = datetime(2025, 8, 20, tzinfo=timezone.utc)
RUN_DATES = (date(2025, 8, 20), date(2025, 10, 6))
CLONE_CUTOFF = datetime(2025, 8, 1, tzinfo=timezone.utc)
PRODUCT_KEY = ["product_id"]


def loads(spark: SparkSession, base: str, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """(rows that arrived before the cut-off, rows that arrived after)."""
    changes = tables.read_table(spark, base, "product_changes")
    before = F.col("ingested_at") < F.lit(cutoff)
    return changes.filter(before), changes.filter(~before)


def catalog_upsert_latest(spark: SparkSession, base: str, cutoff: datetime = CUTOFF) -> DataFrame:
    """Two loads upserted into a catalog table: newest per product, not-older wins."""
    configure(spark)
    root = work_dir(spark, "catalog-upsert")
    table = ChangeTable(spark, root, lambda rows: merge.settle_upserts(rows, PRODUCT_KEY, "updated_at"))
    for load in loads(spark, base, cutoff):
        table.change(cdc.latest_per_key(load, PRODUCT_KEY, "updated_at"))
    return table.read().drop("ingested_at")


def catalog_scd2_dated(
    spark: SparkSession, base: str, cutoff: datetime = CUTOFF, run_dates: tuple[date, date] = RUN_DATES
) -> DataFrame:
    """Product history with start date, end date and a current flag, in two dated loads."""
    configure(spark)
    root = work_dir(spark, "catalog-scd2")
    table = ChangeTable(spark, root, lambda rows: merge.settle_dated(rows, PRODUCT_KEY, "updated_at"))
    for load, run_date in zip(loads(spark, base, cutoff), run_dates):
        latest = cdc.latest_per_key(load, PRODUCT_KEY, "updated_at").drop("ingested_at")
        current = table.read().filter("is_current") if table.exists() else None
        table.change(merge.dated_additions(current, latest, PRODUCT_KEY, "updated_at", run_date))
    return table.read()


def keep_newest(df: DataFrame, keys: list[str], sequence_by: str) -> DataFrame:
    """Cleaning step: newest row per key, a null sequence only when nothing else."""
    return cdc.latest_per_key(df, keys, sequence_by)


def remove_null(df: DataFrame, column: str) -> DataFrame:
    """Cleaning step: drop rows whose ``column`` is null."""
    return df.filter(F.col(column).isNotNull())


def catalog_clean_chain(spark: SparkSession, base: str) -> DataFrame:
    """Reusable steps applied in turn with ``DataFrame.transform``."""
    changes = tables.read_table(spark, base, "product_changes")
    return changes.transform(keep_newest, PRODUCT_KEY, "updated_at").transform(remove_null, "updated_at")


def customer_snapshot_history(spark: SparkSession, base: str, cutoff: datetime = CUTOFF) -> DataFrame:
    """Type 2 history fed from two deduplicated snapshot reads (versions between reads are lost)."""
    rows = (
        tables.read_table(spark, base, "customer_updates")
        .filter(F.col("customer_id").isNotNull())
        .select("customer_id", "customer_name", "region", "updated_at", "ingested_at")
    )
    snap1 = cdc.latest_per_key(rows.filter(F.col("ingested_at") < F.lit(cutoff)).drop("ingested_at"),
                               ["customer_id"], "updated_at", sales.CUSTOMER_TIE_BREAK)
    snap2 = cdc.latest_per_key(rows.drop("ingested_at"), ["customer_id"], "updated_at", sales.CUSTOMER_TIE_BREAK)
    return cdc.scd2(snap1.unionByName(snap2), "customer_id", "updated_at", tie_break=sales.CUSTOMER_TIE_BREAK)


def catalog_deep_clone(spark: SparkSession, base: str, cutoff: datetime = CLONE_CUTOFF) -> DataFrame:
    """A clone with its own files survives a later overwrite of the source table."""
    configure(spark)
    root = work_dir(spark, "catalog-clone")
    schema = cat.create_schema(spark, f"{root}/schema.db", "catalog_clone")
    changes = tables.read_table(spark, base, "product_changes")
    source = cat.save_managed(changes, f"{schema}.products")
    clone = cat.save_managed(spark.table(source), f"{schema}.products_clone")
    # the source table was created by this job above; replacing it is the point
    cat.save_managed(changes.filter(F.col("updated_at") >= F.lit(cutoff)), source, mode="overwrite")
    return spark.table(clone)


def catalog_pinned_clone(spark: SparkSession, base: str, cutoff: datetime = CLONE_CUTOFF) -> DataFrame:
    """A view pinned to one stored version; a later version does not change it."""
    configure(spark)
    table = SnapshotTable(spark, work_dir(spark, "catalog-pin"))
    changes = tables.read_table(spark, base, "product_changes")
    table.commit(changes.filter(F.col("ingested_at") < F.lit(cutoff)), "load")
    pin = table.pin("products_pin")
    table.commit(changes, "load")
    return spark.table(pin)
