"""Reports over the current sales state and the dimension change logs.

Every report starts from the type 1 sales table (the latest valid state of
each sale) and the current customer and product rows, computed as batch
plans straight from the sources.  Joins against the sales fact first reduce
the fact by aggregation or ``distinct`` on the join key, so a wholesale
account holding a large share of all sales is collapsed map-side before a
shuffle; the only operator that keeps every sale row next to its customer is
the running total, which splits hot customers into range chunks.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import cdc, windows
from ..sources import tables
from . import sales

SUM = "decimal(31,2)"


def facts(spark: SparkSession, base: str) -> DataFrame:
    return sales.current_facts(spark, base)


def customer_sales_totals(spark: SparkSession, base: str) -> DataFrame:
    """Revenue and number of current sales per buyer (null buyer is one row)."""
    return facts(spark, base).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_sales"), F.sum("total_amt").cast(SUM).alias("revenue")
    )


def sales_orphans(spark: SparkSession, base: str) -> DataFrame:
    """Current sales whose customer or product has no row in its change log.

    The known-id sets are distinct non-null ids, so each side of the two
    left joins holds one row per id; the hot buyer's rows meet a single
    matching row, and AQE splits its join partition when it is skewed.
    """
    known_c = (
        tables.read_table(spark, base, "customer_updates").select("customer_id")
        .filter(F.col("customer_id").isNotNull()).distinct().withColumn("__kc", F.lit(True))
    )
    known_p = (
        tables.read_table(spark, base, "product_changes").select("product_id")
        .filter(F.col("product_id").isNotNull()).distinct().withColumn("__kp", F.lit(True))
    )
    f = facts(spark, base).select("sales_id", "customer_id", "product_id")
    flagged = f.join(known_c, "customer_id", "left").join(known_p, "product_id", "left")
    miss_c, miss_p = F.col("__kc").isNull(), F.col("__kp").isNull()
    missing = (
        F.when(miss_c & miss_p, "both").when(miss_c, "customer").when(miss_p, "product")
    )
    return flagged.filter(miss_c | miss_p).select("sales_id", "customer_id", "product_id", missing.alias("missing"))


def top_products_by_revenue(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest current revenue, with current names.

    Revenue is a partial aggregate per product; the top ``k`` is a
    ``TakeOrderedAndProject`` (per-task top-k, then a merge of k rows per
    task).  Names come from the current product rows restricted by a
    broadcast semi-join to the ``k`` winning ids, a side of exactly ``k`` rows.
    """
    revenue = facts(spark, base).groupBy("product_id").agg(F.sum("total_amt").cast(SUM).alias("revenue"))
    top = revenue.orderBy(F.col("revenue").desc(), F.col("product_id").asc_nulls_last()).limit(k)
    names = sales.current_products(spark, base).select("product_id", "product_name")
    names = names.join(F.broadcast(top.select("product_id")), "product_id", "left_semi")
    ranked = top.join(names, "product_id", "left")
    w = Window.orderBy(F.col("revenue").desc(), F.col("product_id").asc_nulls_last())
    return ranked.select(
        F.row_number().over(w).cast("int").alias("position"), "product_id", "product_name", "revenue"
    )


def customer_running_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Each current sale with its buyer's running and total revenue in time order."""
    f = facts(spark, base).select("sales_id", "customer_id", "created_at", "total_amt")
    out = windows.running_sum(
        f, "total_amt", [F.col("created_at").asc(), F.col("sales_id").asc()], keys=["customer_id"],
        running_col="running_amt", total_col="customer_amt",
    )
    return out.select("sales_id", "customer_id", "created_at", "total_amt", "running_amt", "customer_amt")


def latest_sale_per_customer(spark: SparkSession, base: str) -> DataFrame:
    """The newest current sale of every buyer (ties: the greatest sales id)."""
    best = facts(spark, base).groupBy("customer_id").agg(
        F.max(F.struct("created_at", "sales_id", "total_amt")).alias("s")
    )
    return best.select("customer_id", "s.sales_id", "s.created_at", "s.total_amt")


def _sale_customers(spark: SparkSession, base: str, condition=None) -> DataFrame:
    f = facts(spark, base)
    if condition is not None:
        f = f.filter(condition)
    return f.select("customer_id").distinct()


def customers_without_sales(spark: SparkSession, base: str) -> DataFrame:
    """Current customers with no current valid sale (anti-join on distinct buyer ids)."""
    return sales.current_customers(spark, base).join(_sale_customers(spark, base), "customer_id", "left_anti")


def bulk_buyers(spark: SparkSession, base: str, min_quantity: int = 20) -> DataFrame:
    """Current customers with a current sale of at least ``min_quantity`` units."""
    buyers = _sale_customers(spark, base, F.col("quantity") >= min_quantity)
    return sales.current_customers(spark, base).join(buyers, "customer_id", "left_semi")


def customer_sales_summary(spark: SparkSession, base: str) -> DataFrame:
    """Every current customer with their number and value of current sales."""
    per = customer_sales_totals(spark, base)
    c = sales.current_customers(spark, base)
    return c.join(per, "customer_id", "left").select(
        "customer_id", "customer_name", "region",
        F.coalesce("n_sales", F.lit(0)).cast("bigint").alias("n_sales"),
        F.coalesce("revenue", F.lit(0)).cast(SUM).alias("revenue"),
    )


def category_zone_pivot(spark: SparkSession, base: str) -> DataFrame:
    """Current revenue per product category, one column per store zone."""
    src = sales.read_sources(spark, base)
    east = src["east_sales"].withColumn("zone", F.lit("east"))
    west = src["west_sales"].withColumn("zone", F.lit("west"))
    # zone rides along after the tie-break columns; ids never occur in both zones
    bronze = sales.bronze_sales(east, west).filter(F.col("created_at").isNotNull())
    changes = bronze.select(
        "sales_id", "customer_id", "product_id", "quantity", "price_per_unit", "created_at",
        (F.col("price_per_unit") * F.col("quantity")).alias("total_amt"), "zone",
    )
    f = sales.fact_sales(changes)
    per = f.groupBy("product_id", "zone").agg(F.sum("total_amt").alias("amt"))
    joined = per.join(sales.current_products(spark, base).select("product_id", "category"), "product_id")
    pivot = joined.groupBy("category").pivot("zone", ["east", "west"]).agg(F.sum("amt"))
    return pivot.select(
        "category", F.col("east").cast(SUM).alias("east_sales"), F.col("west").cast(SUM).alias("west_sales")
    )


# ------------------------------------------------- dimension change logs --

def _customer_rows(spark: SparkSession, base: str) -> DataFrame:
    return (
        tables.read_table(spark, base, "customer_updates")
        .filter(F.col("customer_id").isNotNull())
        .select("customer_id", "customer_name", "region", "updated_at")
    )


def customer_scd1_ignore_nulls(spark: SparkSession, base: str) -> DataFrame:
    """Latest customer state where a null in a change keeps the earlier value."""
    return cdc.scd1_ignore_nulls(_customer_rows(spark, base), "customer_id", "updated_at", sales.CUSTOMER_TIE_BREAK)


def customer_scd2_region_history(spark: SparkSession, base: str) -> DataFrame:
    """Customer history where only a region change opens a version."""
    return cdc.scd2(
        _customer_rows(spark, base), "customer_id", "updated_at", track=["region"],
        tie_break=sales.CUSTOMER_TIE_BREAK,
    )


def active_catalog_with_deletes(spark: SparkSession, base: str) -> DataFrame:
    """Current product catalog where a discontinued flag deletes the product."""
    return discontinued_removed(tables.read_table(spark, base, "product_changes"))


def discontinued_removed(changes: DataFrame) -> DataFrame:
    """The catalog that a product change log leaves, without discontinued products."""
    rows = changes.filter(F.col("product_id").isNotNull()).drop("ingested_at")
    return cdc.scd1(
        rows, "product_id", "updated_at", sales.PRODUCT_TIE_BREAK,
        delete_when=F.col("is_discontinued") == F.lit(True),
    )


# ----------------------------------------------------------------- layout --

def sales_clustered_layout(
    spark: SparkSession, base: str,
    customers: tuple[int, int] = (100000000, 100000999),
    times: tuple[datetime, datetime] = (datetime(2025, 8, 1, tzinfo=timezone.utc), datetime(2025, 8, 15, tzinfo=timezone.utc)),
    n_files: int | None = None,
) -> DataFrame:
    """Cluster east sales by (customer, sale time), then read one range of both.

    The filter is pushed to the Parquet scan, whose per-file and per-row-group
    min/max statistics skip files outside the ranges.
    """
    from ..operators import layout
    from ..session import configure, work_dir

    configure(spark)
    path = f"{work_dir(spark, 'sales-clustered')}/east_sales"
    layout.cluster_table(tables.read_table(spark, base, "east_sales"), path, ["customer_id", "created_at"], n_files)
    lo, hi = customers
    t1, t2 = times
    return spark.read.parquet(path).filter(
        F.col("customer_id").between(lo, hi)
        & (F.col("created_at") >= F.lit(t1))
        & (F.col("created_at") < F.lit(t2))
    )
