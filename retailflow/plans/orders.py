"""Analytics over the flat web order export (``web_orders``).

Aggregates are written in SQL where the natural form is SQL (grouping on a
select alias, filtering an aggregated derived table) and as DataFrame calls
elsewhere; both compile to the same Catalyst plans.  Global orderings
(ranks and running totals over *all* order lines) go through
:mod:`retailflow.operators.windows`, which splits the order into range
chunks instead of sorting the whole table in one task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import policies
from ..operators import merge, windows
from ..operators.snapshots import SnapshotTable
from ..session import configure, unique_name, work_dir
from ..sources import tables

ORDER_COLUMNS = [
    "order_id", "user_id", "order_date", "product_category", "price_per_unit", "quantity",
    "payment_method", "order_status", "batch_no",
]

# Short codes attached to order statuses, matched exactly.
STATUS_CODES = {
    "Delivered": "DLV",
    "Shipped": "SHP",
    "Pending": "PND",
    "Cancelled": "CNL",
    "Returned": "RTN",
}


def web_orders(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_table(spark, base, "web_orders")


def _view(spark: SparkSession, df: DataFrame, prefix: str = "web_orders") -> str:
    name = unique_name(prefix)
    df.createOrReplaceTempView(name)
    return name


def monthly_category_orders(spark: SparkSession, base: str) -> DataFrame:
    """Orders per calendar month (1-12, ignoring the year) and category."""
    v = _view(spark, web_orders(spark, base))
    return spark.sql(
        f"""
        SELECT month(order_date) AS order_month, product_category, count(order_id) AS total_orders
        FROM {v}
        GROUP BY order_month, product_category
        """
    )


def home_decor_monthly(spark: SparkSession, base: str, category: str = "Home Decor") -> DataFrame:
    """Rows of the monthly aggregate for one category, as a filtered derived table.

    Catalyst pushes the outer filter below the aggregate into the scan, so
    only the category's rows are grouped.
    """
    v = _view(spark, monthly_category_orders(spark, base), "monthly_orders")
    return spark.sql(f"SELECT * FROM (SELECT * FROM {v}) WHERE product_category = :cat", args={"cat": category})


def payment_flag(spark: SparkSession, base: str) -> DataFrame:
    """Flag cancelled or returned orders as 'Card', 'Cash' or 'n/a' by payment method."""
    o = web_orders(spark, base)
    closed = F.col("order_status").isin("Cancelled", "Returned")
    flag = (
        F.when(F.col("payment_method").like("%Card") & closed, "Card")
        .when(F.col("payment_method").isin("PayPal", "UPI") & closed, "Cash")
        .otherwise("n/a")
    )
    return o.withColumn("payment_flag", flag)


def distinct_payment_methods(spark: SparkSession, base: str) -> DataFrame:
    return web_orders(spark, base).select("payment_method").distinct()


def price_order() -> list[Column]:
    """Unit price highest first (nulls last), then order id and drop number."""
    return [F.col("price_per_unit").desc_nulls_last(), F.col("order_id").asc(), F.col("batch_no").asc()]


def price_rank_windows(spark: SparkSession, base: str) -> DataFrame:
    """Position, rank and dense rank of every order line by unit price, highest first."""
    o = web_orders(spark, base).select("order_id", "batch_no", "price_per_unit")
    ranked = windows.global_ranks(o, price_order(), F.col("price_per_unit").desc_nulls_last(), "price_per_unit")
    return ranked.select("order_id", "batch_no", "price_per_unit", "rn", "rank", "dense_rank")


def price_running_total(spark: SparkSession, base: str) -> DataFrame:
    """Row-by-row running total and grand total of unit price, highest first."""
    o = web_orders(spark, base).select("order_id", "batch_no", "price_per_unit")
    out = windows.running_sum(o, "price_per_unit", price_order(), running_col="cum_sum", total_col="total")
    return out.select(
        "order_id", "batch_no", "price_per_unit",
        F.col("total").cast("decimal(20,2)").alias("total"),
        F.coalesce(F.col("cum_sum"), F.lit(0)).cast("decimal(20,2)").alias("cum_sum"),
    )


def order_date_fields(spark: SparkSession, base: str, report_date: date = date(2025, 10, 1)) -> DataFrame:
    """Due date, prior date, age in days, month and dd-MM-yyyy text of each order date."""
    d = F.col("order_date")
    return web_orders(spark, base).select(
        "order_id", "order_date",
        F.date_add(d, 7).alias("due_date"),
        F.date_sub(d, 7).alias("prior_date"),
        F.datediff(F.lit(report_date), d).alias("age_days"),
        F.month(d).alias("order_month"),
        F.date_format(d, "dd-MM-yyyy").alias("date_text"),
    )


def status_code(status: Column) -> Column:
    """Look a status up in the literal code map; null when absent.

    The map is a literal in the plan, so every task has it without a join
    or a broadcast variable.
    """
    pairs = []
    for k, v in STATUS_CODES.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.when(status.isNotNull(), F.try_element_at(F.create_map(*pairs), status))


def order_status_labels(spark: SparkSession, base: str) -> DataFrame:
    return web_orders(spark, base).select("order_id", "order_status", status_code(F.col("order_status")).alias("status_code"))


def recategorize_fashion(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Rename category Fashion to GenZ Fashion, stored as the table's next version."""
    configure(spark)
    table = SnapshotTable(spark, root or work_dir(spark, "orders-recategorize"))
    table.commit(web_orders(spark, base), "load")
    updated = merge.update_where(table.read(), F.col("product_category") == "Fashion", {"product_category": F.lit("GenZ Fashion")})
    version = table.commit(updated, "update")
    return table.read(version)


def orders_in_category(spark: SparkSession, base: str, category: str = "Home Decor") -> DataFrame:
    """Orders of one category through a table function stored in the catalog."""
    view = policies.register_path_view(spark, tables.table_path(base, "web_orders"), "web_orders_src")
    fn = "orders_in_category"
    spark.sql(
        f"CREATE OR REPLACE FUNCTION {fn}(cat STRING) RETURNS TABLE "
        f"RETURN SELECT * FROM {view} WHERE product_category = cat"
    )
    return spark.sql(f"SELECT * FROM {fn}(:cat)", args={"cat": category})


def discounted_price(spark: SparkSession, base: str) -> DataFrame:
    """Unit price after a ten percent discount, through a stored SQL function."""
    view = policies.register_path_view(spark, tables.table_path(base, "web_orders"), "web_orders_src")
    fn = "discount_ten_percent"
    spark.sql(
        f"CREATE OR REPLACE FUNCTION {fn}(price DECIMAL(10,2)) RETURNS DECIMAL(10,2) "
        "RETURN CAST(round(price * 0.90, 2) AS DECIMAL(10,2))"
    )
    return spark.sql(f"SELECT order_id, price_per_unit, {fn}(price_per_unit) AS discounted_price FROM {view}")


def masked_orders(spark: SparkSession, base: str, viewer: str = "lin.vo@example.com") -> DataFrame:
    """Orders as one viewer sees them: buyer ids masked unless the viewer is an Admin."""
    groups = tables.read_table(spark, base, "user_groups")
    return policies.mask_column(web_orders(spark, base), "user_id", groups, viewer, policies.UNMASKED_GROUP)


def row_filtered_orders(spark: SparkSession, base: str, viewer: str = "ana.keller@example.com") -> DataFrame:
    """Orders whose payment method is granted to the viewer in ``access_map``."""
    grants = tables.read_table(spark, base, "access_map")
    return policies.row_filter(web_orders(spark, base), "payment_method", grants, "payment_category", viewer)
