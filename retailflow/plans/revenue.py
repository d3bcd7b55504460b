"""Revenue reports that combine channels, dates and versions of the dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import cdc
from ..session import configure
from ..sources import files, tables
from . import sales
from .order_tables import DROP_TIE_BREAK, save_as_table
from .orders import web_orders

REVENUE = "decimal(31,2)"


def latest_orders(orders: DataFrame) -> DataFrame:
    """Each order once, as its last file drop left it."""
    return cdc.latest_per_key(orders, "order_id", "batch_no", DROP_TIE_BREAK)


def orders_daily_revenue_running(spark: SparkSession, base: str) -> DataFrame:
    """Web revenue per day and category, with a running total that starts anew each month.

    The running total runs over days, not orders, so its groups are small.
    """
    amount = F.coalesce(F.col("price_per_unit") * F.col("quantity"), F.lit(0))
    orders = latest_orders(web_orders(spark, base))
    daily = orders.groupBy("order_date", "product_category").agg(F.sum(amount).cast(REVENUE).alias("revenue"))
    month = Window.partitionBy("product_category", F.trunc("order_date", "month")).orderBy("order_date")
    return daily.withColumn("running_revenue", F.sum("revenue").over(month).cast(REVENUE))


def sales_by_region_at_sale_time(spark: SparkSession, base: str) -> DataFrame:
    """Monthly sales by the region and category that were in force when each sale was made.

    Versions of one key never overlap, so a sale meets at most one of them.
    The joins are on the key with the time as a further condition; Spark splits
    the partition of a buyer with very many sales.
    """
    source = sales.read_sources(spark, base)
    customers = sales.dim_customers(sales.customer_changes(sales.bronze_customers(source["customer_updates"])))
    products = sales.dim_products(sales.product_changes(sales.bronze_products(source["product_changes"])))

    def in_force(history: DataFrame, key: str, value: str) -> DataFrame:
        return history.select(F.col(key), value, F.col(cdc.START_AT).alias("since"), F.col(cdc.END_AT).alias("until"))

    def at_sale(dated: DataFrame, history: DataFrame, key: str) -> DataFrame:
        valid = (history.since <= dated.created_at) & (history.until.isNull() | (history.until > dated.created_at))
        return dated.join(history, (dated[key] == history[key]) & valid).drop(history[key], "since", "until")

    sold = sales.current_facts(spark, base).select("customer_id", "product_id", "created_at", "total_amt")
    dated = at_sale(sold, in_force(customers, "customer_id", "region"), "customer_id")
    dated = at_sale(dated, in_force(products, "product_id", "category"), "product_id")
    return dated.groupBy(F.trunc("created_at", "month").alias("sale_month"), "region", "category").agg(
        F.count("*").alias("n_sales"), F.sum("total_amt").cast(REVENUE).alias("total_sales")
    )


def _channel(orders: DataFrame, channel: str, ordered_at: Column, amount: Column) -> DataFrame:
    return orders.select(F.date_format(ordered_at, "yyyy-MM"), F.lit(channel), F.coalesce(amount.cast("double"), F.lit(0.0)))


def channel_monthly_revenue(spark: SparkSession, base: str, web_csv: str, app_json: str) -> DataFrame:
    """Orders and revenue per month of the stores, the web shop and the app.

    ``web_csv`` holds the web shop's orders as CSV, ``app_json`` the app's as
    JSON documents over several lines.  The report is saved as a table.
    """
    configure(spark)
    web = latest_orders(files.read_csv(spark, web_csv, tables.schema_of("web_orders")))
    app = files.read_json_documents(spark, app_json, tables.schema_of("app_orders")).select("order_id", "order_timestamp", "items")
    paid = F.aggregate("items", F.lit(0.0), lambda total, i: total + F.coalesce(i["quantity"] * i["price"], F.lit(0.0)))
    parts = [
        _channel(sales.current_facts(spark, base), "store", F.col("created_at"), F.col("total_amt")),
        _channel(web, "web", F.col("order_date"), F.col("price_per_unit") * F.col("quantity")),
        _channel(app.dropDuplicates(["order_id"]), "app", F.try_to_timestamp("order_timestamp"), paid),
    ]
    rows = parts[0].union(parts[1]).union(parts[2]).toDF("month", "channel", "amount")
    report = rows.groupBy("month", "channel").agg(F.count("*").alias("orders"), F.sum("amount").alias("revenue"))
    report = report.withColumn("average_order", F.col("revenue") / F.col("orders"))
    return spark.table(save_as_table(spark, report, "channel-revenue"))
