"""Store sales over time: daily revenue load by load, and monthly archives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.distribution import file_report, write_limited_files
from ..session import configure, stored, unique_name, work_dir
from ..sources import catalog
from . import sales
from .order_tables import save_as_table
from .revenue import REVENUE


def revenue_changes(bronze: DataFrame) -> DataFrame:
    """``(load, sale_date, revenue, change)``: each day's revenue after every load that changed its sales.

    Loads are the weeks, Monday to Sunday, in which rows arrived.  A sale counts
    as its latest row so far says; a corrected one leaves its old day.  The rows
    of a load are reduced to one per sale before they are compared.
    """
    state = F.struct("created_at", *sales.SALES_TIE_BREAK, (F.col("price_per_unit") * F.col("quantity")).alias("total_amt"))
    load = F.date_trunc("week", "ingested_at").cast("date")
    arrived = bronze.filter("created_at is not null").groupBy("sales_id", load.alias("load")).agg(F.max(state).alias("state"))
    so_far = Window.partitionBy("sales_id").orderBy("load")
    after = arrived.withColumn("now", F.max("state").over(so_far)).withColumn("before", F.lag("now").over(so_far))

    def entry(state: str, sign: int) -> Column:
        return F.struct(
            F.to_date(f"{state}.created_at").alias("sale_date"), (sign * F.col(f"{state}.total_amt")).cast(REVENUE).alias("amount")
        )

    moved = after.filter("not now <=> before").select("load", F.explode(F.array(entry("now", 1), entry("before", -1))).alias("entry"))
    changes = moved.select("load", "entry.*").filter("sale_date is not null")
    changes = changes.groupBy("load", "sale_date").agg(F.sum("amount").cast(REVENUE).alias("change"))
    day = Window.partitionBy("sale_date").orderBy("load")
    return changes.select("load", "sale_date", F.sum("change").over(day).cast(REVENUE).alias("revenue"), "change")


def keep_daily_revenue(spark: SparkSession, changes: DataFrame) -> str:
    """Bring a table of daily revenue up to date load by load; returns its name.

    The table has one partition per day, and a load replaces only those of the
    days whose revenue it changed.
    """
    schema = catalog.create_schema(spark, f"{work_dir(spark, 'daily-revenue')}/schema.db", "daily_revenue")
    table = catalog.create_table(spark, f"{schema}.{unique_name('days')}", f"revenue {REVENUE}, sale_date date", partition="sale_date")
    for (load,) in changes.select("load").distinct().orderBy("load").collect():
        catalog.replace_partitions(spark, table, changes.filter(F.col("load") == load))
    return table


def daily_revenue_restatements(spark: SparkSession, base: str) -> DataFrame:
    """Per day, its revenue as first reported and as it stands, and how many loads restated it."""
    configure(spark)
    source = sales.read_sources(spark, base)
    changes = stored(revenue_changes(sales.bronze_sales(source["east_sales"], source["west_sales"])), "revenue-changes")
    first = changes.groupBy("sale_date").agg(F.min(F.struct("load", "revenue")).alias("first"))
    restated = changes.join(first, "sale_date").groupBy("sale_date").agg(
        F.first("first.revenue").alias("first_revenue"),
        F.count_if((F.col("load") > F.col("first.load")) & (F.col("change") != 0)).alias("restatements"),
    )
    table = keep_daily_revenue(spark, changes.filter("change <> 0"))
    return restated.join(spark.table(table), "sale_date").select(
        "sale_date", "first_revenue", F.col("revenue").alias("final_revenue"), "restatements"
    )


def archive_sales(spark: SparkSession, bronze: DataFrame, path: str, most_rows: int = 25_000) -> str:
    """Write sales as monthly files of limited size; returns the name of the manifest table.

    The manifest lists every file with its bytes, rows, units and amount, as
    read back from the files themselves.
    """
    dated = bronze.withColumn("sale_month", F.trunc("created_at", "month"))
    write_limited_files(dated, path, "sale_month", [F.col("created_at"), F.col("sales_id")], most_rows)
    amount = F.sum(F.col("price_per_unit") * F.col("quantity")).cast(REVENUE)
    month = F.first("sale_month").cast("date").alias("sale_month")
    manifest = file_report(spark, path, month, F.sum("quantity").alias("units"), amount.alias("amount"))
    return save_as_table(spark, manifest, "sales-manifest")


def sales_archive_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Per month of archived store sales: files, rows, units, amount and the rows of the largest file."""
    configure(spark)
    source = sales.read_sources(spark, base)
    bronze = sales.bronze_sales(source["east_sales"], source["west_sales"])
    manifest = spark.table(archive_sales(spark, bronze, f"{work_dir(spark, 'sales-archive')}/files"))
    return manifest.groupBy("sale_month").agg(
        F.count("*").alias("files"),
        F.sum("rows").alias("rows"),
        F.sum("units").alias("units"),
        F.sum("amount").cast(REVENUE).alias("amount"),
        F.max("rows").alias("largest_file"),
    )
