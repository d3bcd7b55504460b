"""Customer name presentation and bank account profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import names
from ..session import configure, unique_name, work_dir
from ..sources import tables


def customer_name_forms(spark: SparkSession, base: str) -> DataFrame:
    c = tables.read_table(spark, base, "customer_updates")
    forms = names.name_forms(F.col("customer_name"))
    return c.select("customer_id", *[v.alias(k) for k, v in forms.items()])


def customer_name_prefix(spark: SparkSession, base: str) -> DataFrame:
    """'Mr ' + name through a stored SQL function and a registered Python function."""
    sql_fn = names.register_sql_prefix(spark, "mr_prefix_sql")
    py_fn = names.register_python_prefix(spark, "mr_prefix_py")
    view = unique_name("customer_updates")
    tables.read_table(spark, base, "customer_updates").createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT customer_id, customer_name, {sql_fn}(customer_name) AS sql_name, "
        f"{py_fn}(customer_name) AS py_name FROM {view}"
    )


def bank_age_profile(spark: SparkSession, base: str) -> DataFrame:
    """Share of holders over sixty and the mean balance, in one aggregate pass."""
    b = tables.read_table(spark, base, "bank_accounts")
    agg = b.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("age") > 60).alias("over60"),
        F.avg("balance").alias("mean_balance"),
    )
    return agg.select(
        "total", "over60",
        F.try_divide(F.col("over60") * 100.0, F.col("total")).cast("double").alias("over60_pct"),
        "mean_balance",
    )


def bank_under20_extract(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Save up to ``n`` accounts of holders under twenty as a Parquet extract."""
    configure(spark)
    path = f"{work_dir(spark, 'bank-under20')}/extract"
    b = tables.read_table(spark, base, "bank_accounts")
    b.filter(F.col("age") < 20).limit(n).write.parquet(path)
    return spark.read.parquet(path)


def bank_high_balance(spark: SparkSession, base: str, threshold: int = 4000) -> DataFrame:
    """Accounts with a stored balance above ``threshold``, showing balance + 5."""
    b = tables.read_table(spark, base, "bank_accounts")
    return b.filter(F.col("balance") > threshold).select("account_id", (F.col("balance") + 5).alias("balance_plus_5"))
