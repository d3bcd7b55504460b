"""Jobs over mobile-app order documents (nested structs and arrays).

Replayed documents are exact copies sharing an ``order_id``, so one row per
``order_id`` is the deduplicated document set; jobs project the few columns
they need before deduplicating, so the shuffle carries narrow rows.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions import nested
from ..session import configure, stored
from ..sources import files, tables
from .order_tables import save_as_table

# Batch flattening: one row per (delivery update, item) pair.
BATCH_FLAT_FIELDS = [
    ("customer.customer_id", "customer_id"),
    ("customer.email", "email"),
    ("customer.address.city", "city"),
    ("customer.address.country", "country"),
    ("customer.name", "name"),
    ("delivery_update", "delivery_update"),
    ("item.item_id", "item_id"),
    ("item.price", "price"),
    ("item.product_name", "product_name"),
    ("item.quantity", "quantity"),
    ("order_id", "order_id"),
    ("order_timestamp", "order_timestamp"),
    ("payment.amount", "amount"),
    ("payment.currency", "currency"),
    ("payment.method", "method"),
]

# Streamed flattening: one row per item, metadata kept nested.
STREAM_FLAT_FIELDS = [
    ("order_id", "order_id"),
    ("order_timestamp", "order_timestamp"),
    ("customer.customer_id", "customer_id"),
    ("customer.name", "name"),
    ("customer.email", "email"),
    ("customer.address.city", "city"),
    ("customer.address.postal_code", "postal_code"),
    ("customer.address.country", "country"),
    ("item.item_id", "item_id"),
    ("item.product_name", "product_name"),
    ("item.quantity", "quantity"),
    ("item.price", "price"),
    ("payment.method", "method"),
    ("payment.transaction_id", "transaction_id"),
    ("metadata", "metadata"),
]


def app_orders(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_table(spark, base, "app_orders")


def app_orders_dedup(spark: SparkSession, base: str) -> DataFrame:
    """One document per order id (replays are identical copies)."""
    return app_orders(spark, base).dropDuplicates(["order_id"])


def customer_order_lists(spark: SparkSession, base: str) -> DataFrame:
    """Per customer: sorted distinct order ids, their count and total item count."""
    docs = app_orders(spark, base).select(
        F.col("customer.customer_id").alias("customer_id"), "order_id", nested.array_size("items").alias("n")
    ).distinct()
    return docs.groupBy("customer_id").agg(
        F.sort_array(F.collect_list("order_id")).alias("order_ids"),
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("n").cast("bigint").alias("n_items"),
    )


def order_item_flags(spark: SparkSession, base: str, item_id: str = "I500") -> DataFrame:
    """Per order: item count, second item id and whether it holds ``item_id``."""
    return app_orders(spark, base).select(
        "order_id",
        nested.array_size("items").cast("int").alias("n_items"),
        nested.element("items", 1).getField("item_id").alias("second_item_id"),
        nested.contains_field("items", "item_id", item_id).alias("has_item"),
    ).dropDuplicates(["order_id"])


def flatten_batch(docs: DataFrame) -> DataFrame:
    """Delivery update by item: the cross product of both arrays per document."""
    return nested.flatten(docs, {"delivery_update": "delivery_updates", "item": "items"}, BATCH_FLAT_FIELDS)


def flatten_stream(docs: DataFrame) -> DataFrame:
    """One row per item, keeping item-less documents, metadata left nested."""
    return nested.flatten(docs, {"item": "items"}, STREAM_FLAT_FIELDS, outer=True)


def app_orders_flatten_batch(spark: SparkSession, base: str) -> DataFrame:
    """Flatten every document and save the result as a catalog table."""
    from .order_tables import save_as_table

    configure(spark)
    table = save_as_table(spark, flatten_batch(app_orders(spark, base)), "app-orders-flat")
    return spark.table(table)


class OrderIntake(NamedTuple):
    """Names of the tables that hold loaded orders and unreadable lines, and how many lines went where."""

    orders: str
    quarantine: str
    n_orders: int
    n_unreadable: int


def load_order_lines(spark: SparkSession, path: str) -> OrderIntake:
    """Load files with one order document per line; lines that can't be read go to a quarantine table.

    The files are parsed once.  A damaged line affects no other.
    """
    configure(spark)
    lines = files.read_json_lines(spark, path, tables.schema_of("app_orders"), unreadable="unreadable_line")
    damaged, counted = F.col("unreadable_line").isNotNull(), Observation("order lines")
    parsed = stored(
        lines.observe(counted, F.count_if(~damaged).alias("orders"), F.count_if(damaged).alias("unreadable")), "order-lines"
    )
    orders = save_as_table(spark, parsed.filter(~damaged).drop("unreadable_line"), "app-orders")
    quarantine = save_as_table(spark, parsed.filter(damaged).select("unreadable_line"), "unreadable-orders")
    return OrderIntake(orders, quarantine, counted.get["orders"], counted.get["unreadable"])


def products_bought_together(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of products that share an order, and how much more often than by chance.

    A pair is made within its order, where only few products meet; everything
    after that are counts.
    """
    configure(spark)
    names = F.array_sort(F.array_distinct(F.filter("items.product_name", lambda name: name.isNotNull())))
    baskets = stored(app_orders_dedup(spark, base).select(names.alias("names")).filter("size(names) > 0"), "baskets")
    single = baskets.select(F.explode("names").alias("product")).groupBy("product").agg(F.count("*").alias("orders"))
    placed = baskets.select("names", F.posexplode("names").alias("at", "product_a"))
    rest = F.slice("names", F.col("at") + 2, F.size("names"))
    pairs = placed.select("product_a", F.explode(rest).alias("product_b")).groupBy("product_a", "product_b")
    counted = pairs.agg(F.count("*").alias("orders"))
    for side in ("a", "b"):
        counted = counted.join(single.toDF(f"product_{side}", f"orders_{side}"), f"product_{side}")
    lift = F.col("orders") * F.lit(float(baskets.count())) / (F.col("orders_a") * F.col("orders_b"))
    return counted.select("product_a", "product_b", "orders", "orders_a", "orders_b", lift.alias("lift"))
