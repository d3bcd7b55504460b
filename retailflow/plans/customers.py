"""Customers across all channels: overview, sales with names, probable duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.udfs import plain_name_udf
from ..operators.aggregates import exact_medians
from ..operators.components import connected_components
from ..operators.joins import join_spread
from ..session import configure, stored, unique_name, work_dir
from ..sources import catalog
from . import sales, upkeep
from .app_orders import app_orders_dedup
from .revenue import REVENUE


def purchases(spark: SparkSession, base: str) -> DataFrame:
    """Everything that known customers bought: customer_id, channel, amount, bought_at."""
    store = sales.current_facts(spark, base).select("customer_id", F.lit("store"), "total_amt", "created_at")
    till = upkeep.sales_replica_from_log(spark, base).select(
        "customer_id", F.lit("till"), F.col("quantity") * F.col("price_per_unit"), "changed_at"
    )
    paid = F.aggregate("items", F.lit(0.0), lambda total, i: total + F.coalesce(i["quantity"] * i["price"], F.lit(0.0)))
    app = app_orders_dedup(spark, base).select("customer.customer_id", F.lit("app"), paid, "received_at")
    rows = None
    for part in (store, till, app):
        part = part.toDF("customer_id", "channel", "amount", "bought_at")
        part = part.withColumn("amount", F.coalesce(F.col("amount").cast("double"), F.lit(0.0)))
        rows = part if rows is None else rows.union(part)
    return rows.filter("customer_id is not null")


def customer_360(spark: SparkSession, base: str) -> DataFrame:
    """One row per customer: who they are and what they bought in each channel.

    Names, totals and typical purchases are saved as tables in buckets of
    customers, so this report and others that combine them need no shuffle.
    """
    configure(spark)
    bought = stored(purchases(spark, base), "purchases")
    counts = [F.count_if(F.col("channel") == c).alias(f"{c}_purchases") for c in ("store", "till", "app")]
    totals = bought.groupBy("customer_id").agg(*counts, F.sum("amount").alias("revenue"), F.max("bought_at").alias("last_purchase"))
    typical = exact_medians(bought, "customer_id", "amount").withColumnRenamed("median", "typical_purchase")
    names = sales.current_customers(spark, base).select("customer_id", "customer_name", "region")

    schema = catalog.create_schema(spark, f"{work_dir(spark, 'customers')}/schema.db", "customers")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    kept = [
        catalog.save_bucketed(part, f"{schema}.{unique_name(name)}", "customer_id", buckets)
        for name, part in (("names", names), ("totals", totals), ("typical", typical))
    ]
    return overview(*kept)


def overview(names: DataFrame, totals: DataFrame, typical: DataFrame) -> DataFrame:
    """Combine the three customer tables; each may lack customers of the others.

    The full join comes last, since its result no longer lies in buckets.
    """
    known = names.join(totals.hint("merge").join(typical.hint("merge"), "customer_id", "left"), "customer_id", "full")
    none = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("store_purchases", "till_purchases", "app_purchases")]
    revenue = F.coalesce("revenue", F.lit(0.0)).alias("revenue")
    return known.select("customer_id", "customer_name", "region", *none, revenue, "typical_purchase", "last_purchase")


def sales_with_names(spark: SparkSession, base: str) -> DataFrame:
    """Every current sale with the names of its customer and product, for use outside the warehouse.

    Sales without a known customer or product stay.  A wholesale customer's
    sales, or those of a product that sells all over, are joined by many tasks.
    """
    configure(spark)
    sold = stored(sales.current_facts(spark, base), "current-sales")
    customers = sales.current_customers(spark, base).select("customer_id", "customer_name", "region")
    products = sales.current_products(spark, base).select("product_id", "product_name", "category")
    named = join_spread(sold, customers, "customer_id", "left")
    return join_spread(stored(named, "named-sales"), products, "product_id", "left").drop("quantity", "price_per_unit")


def customer_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Customers whose names are equal or one character apart, directly or through others.

    Equal names are first made one.  Names then meet in what is left of them
    when a character goes: names of one length at the same place, a longer name
    at the shorter one itself.  So no name is compared with all others.
    """
    configure(spark)
    customers = sales.current_customers(spark, base).select(
        "customer_id", "customer_name", plain_name_udf()("customer_name").alias("plain")
    )
    customers = stored(customers.filter("plain <> ''"), "plain-names")
    names = customers.groupBy("plain").agg(F.min("customer_id").alias("node"))
    groups = connected_components(_one_apart(names))
    grouped = customers.join(names, "plain").join(groups, "node", "left")
    grouped = grouped.select("customer_id", "customer_name", F.coalesce("component", "node").alias("group_id"))
    sizes = grouped.groupBy("group_id").agg(F.count("*").alias("group_size")).filter("group_size > 1")
    return grouped.join(sizes, "group_id").select("customer_id", "customer_name", "group_id", "group_size")


def _one_apart(names: DataFrame) -> DataFrame:
    """Links between nodes that connect all names one character apart."""
    place = F.col("place")
    left = F.concat(F.substring("plain", F.lit(1), place - 1), F.substring("plain", place + 1, F.length("plain")))
    cut = names.select("node", F.posexplode(F.sequence(F.lit(1), F.length("plain"))).alias("at", "place")).join(names, "node")
    cut = cut.select("node", "place", left.alias("left"))
    # Names with one gap at one place differ in that character only, so there are few of them.
    same_length = cut.withColumn("hub", F.min("node").over(Window.partitionBy("place", "left"))).select("hub", "node")
    longer = cut.join(names.select(F.col("node").alias("hub"), F.col("plain").alias("left")), "left").select("hub", "node")
    return same_length.union(longer).filter("hub <> node")


def customer_retention_cohorts(spark: SparkSession, base: str) -> DataFrame:
    """How many customers buy again in later months, by the month of their first purchase.

    Sales are summed per customer and month first, so even a wholesale account
    is a handful of rows afterwards.
    """
    configure(spark)
    month = F.trunc("created_at", "month").alias("month")
    monthly = sales.current_facts(spark, base).filter("customer_id is not null").groupBy("customer_id", month)
    monthly = monthly.agg(F.sum("total_amt").alias("revenue"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    dated = monthly.withColumn("cohort_month", first)
    later = F.months_between("month", "cohort_month").cast("int").alias("months_later")
    report = dated.groupBy("cohort_month", later).agg(F.count("*").alias("customers"), F.sum("revenue").cast(REVENUE).alias("revenue"))
    # All customers of a cohort bought in its own month.
    size = F.max("customers").over(Window.partitionBy("cohort_month"))
    return report.select("cohort_month", "months_later", "customers", (F.col("customers") / size).alias("retention"), "revenue")
