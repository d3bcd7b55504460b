"""Table lifecycle jobs over the web order export.

Saving, describing, viewing, exporting, versioning and restoring a table.
Each job writes under its own fresh folder in the shared work area and
returns a frame that reads what was written, so the result proves the
round trip rather than echoing the input.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cdc, merge
from ..operators.snapshots import ChangeTable, SnapshotTable
from ..session import configure, unique_name, work_dir
from ..sources import catalog, files, tables
from .orders import ORDER_COLUMNS, web_orders

# Tie-break of rows sharing an order id within one drop.
DROP_TIE_BREAK = [
    "order_status", "payment_method", "price_per_unit", "quantity", "user_id", "order_date", "product_category",
]


def _batches(df: DataFrame) -> list[int]:
    """The drop numbers present, ascending (a short list of drop ids)."""
    return [r[0] for r in df.select("batch_no").distinct().orderBy("batch_no").collect()]


def orders_table_drop(spark: SparkSession, base: str) -> DataFrame:
    """Managed and external tables in a new schema; after the drops only external files remain."""
    configure(spark)
    root = work_dir(spark, "orders-drop")
    schema = catalog.create_schema(spark, f"{root}/schema.db", "orders_drop")
    o = web_orders(spark, base)
    catalog.save_managed(o, f"{schema}.orders_managed")
    catalog.save_external(o, f"{schema}.orders_external", f"{root}/external")
    catalog.drop_table(spark, f"{schema}.orders_managed")
    catalog.drop_table(spark, f"{schema}.orders_external")
    catalog.drop_schema(spark, schema)
    return spark.read.parquet(f"{root}/external").select(*ORDER_COLUMNS)


def orders_table_describe(spark: SparkSession, base: str) -> DataFrame:
    """Column names and lower-case types of the saved orders table."""
    configure(spark)
    root = work_dir(spark, "orders-describe")
    schema = catalog.create_schema(spark, f"{root}/schema.db", "orders_describe")
    table = catalog.save_managed(web_orders(spark, base), f"{schema}.orders")
    return catalog.describe_columns(spark, table)


def delivered_orders_view(spark: SparkSession, base: str) -> DataFrame:
    """A stored view over the orders table sees rows appended after it was created."""
    configure(spark)
    root = work_dir(spark, "orders-view")
    schema = catalog.create_schema(spark, f"{root}/schema.db", "orders_view")
    o = web_orders(spark, base)
    table = catalog.save_managed(o.filter(F.col("batch_no") == 1), f"{schema}.orders")
    view = catalog.create_view(spark, f"{schema}.delivered_orders", f"SELECT * FROM {table} WHERE order_status = 'Delivered'")
    o.filter(F.col("batch_no").isNull() | (F.col("batch_no") != 1)).write.insertInto(table)
    return spark.table(view)


def orders_partitioned_export(spark: SparkSession, base: str, day: date = date(2025, 8, 15)) -> DataFrame:
    """Export one folder per order date, then read one date back by pruning folders."""
    configure(spark)
    path = f"{work_dir(spark, 'orders-by-date')}/orders"
    files.write_partitioned(web_orders(spark, base), path, "order_date")
    return files.read_partition(spark, path, "order_date", day, ORDER_COLUMNS)


def orders_csv_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Write orders as CSV with a header, read them back with the declared schema."""
    configure(spark)
    path = f"{work_dir(spark, 'orders-csv')}/orders"
    files.write_csv(web_orders(spark, base), path)
    return files.read_csv(spark, path, tables.schema_of("web_orders"))


def orders_save_modes(spark: SparkSession, base: str) -> DataFrame:
    """Row counts of one target after append, append, overwrite, ignore and error writes."""
    configure(spark)
    path = f"{work_dir(spark, 'orders-modes')}/orders"
    o = web_orders(spark, base)
    steps = [(1, "append"), (2, "append"), (3, "overwrite"), (4, "ignore"), (5, "error")]
    out = []
    for step, mode in steps:
        files.save_with_mode(o.filter(F.col("batch_no") == step), path, mode)
        out.append((step, mode, spark.read.parquet(path).count()))
    return spark.createDataFrame(out, "step int, mode string, rows bigint")


def orders_upsert_drops(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Merge each file drop into the stored orders table in drop order.

    A drop adds its rows; the table settles them when it is read.
    """
    configure(spark)
    table = ChangeTable(spark, root or work_dir(spark, "orders-upsert"), lambda rows: merge.settle_upserts(rows, ["order_id"]))
    o = web_orders(spark, base)
    for b in _batches(o):
        drop = cdc.latest_per_key(o.filter(F.col("batch_no") == b), ["order_id"], None, DROP_TIE_BREAK)
        table.change(drop.select(*ORDER_COLUMNS))
    return table.read()


def _versioned_orders(spark: SparkSession, base: str, root: str, audit_key: str | None = None) -> SnapshotTable:
    """Version 0: drop 1 loaded; version 1: category Fashion renamed."""
    table = SnapshotTable(spark, root, audit_key)
    o = web_orders(spark, base)
    table.commit(o.filter(F.col("batch_no") == 1), "load")
    renamed = merge.update_where(table.read(0), F.col("product_category") == "Fashion",
                                 {"product_category": F.lit("GenZ Fashion")})
    table.commit(renamed, "update")
    return table


def orders_version_history(spark: SparkSession, base: str) -> DataFrame:
    """Versions after a load, an update and an upsert, with row-change counts."""
    configure(spark)
    table = _versioned_orders(spark, base, work_dir(spark, "orders-history"), "order_id")
    o = web_orders(spark, base)
    drop = cdc.latest_per_key(o.filter(F.col("batch_no") == 2), ["order_id"], None, DROP_TIE_BREAK)
    table.commit(merge.upsert(table.read(), drop.select(*ORDER_COLUMNS), ["order_id"]), "upsert")
    return table.history().withColumn("operation", F.regexp_extract("operation", r"^(\w+)", 1))


def orders_version_restore(spark: SparkSession, base: str) -> DataFrame:
    """Restore version 0 after an unwanted update; the restore is version 2."""
    configure(spark)
    table = _versioned_orders(spark, base, work_dir(spark, "orders-restore"))
    table.restore(0)
    return table.read()


def save_as_table(spark: SparkSession, df: DataFrame, prefix: str) -> str:
    """Save a frame as a managed Parquet table in a fresh schema; returns its name."""
    root = work_dir(spark, prefix)
    schema = catalog.create_schema(spark, f"{root}/schema.db", prefix.replace("-", "_"))
    return catalog.save_managed(df, f"{schema}.{unique_name('t')}")
