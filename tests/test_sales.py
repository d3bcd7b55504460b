"""The layered sales job against its reference SQL, in batch and incrementally."""

from __future__ import annotations

import pytest

from retailflow.plans import sales, sales_sql
from retailflow.sources import tables

from conftest import assert_matches_sql


def test_fact_sales(spark, base):
    assert assert_matches_sql(sales.current_facts(spark, base), sales_sql.FACT_SALES_SQL, base) > 0


def test_silver_customers(spark, base):
    assert_matches_sql(sales.current_customers(spark, base), sales_sql.SILVER_CUSTOMERS_SQL, base)


def test_silver_products(spark, base):
    assert_matches_sql(sales.current_products(spark, base), sales_sql.SILVER_PRODUCTS_SQL, base)


def test_dim_customers(spark, base):
    changes = sales.customer_changes(sales.bronze_customers(tables.read_table(spark, base, "customer_updates")))
    assert_matches_sql(sales.dim_customers(changes), sales_sql.DIM_CUSTOMERS_SQL, base)


def test_dim_products(spark, base):
    changes = sales.product_changes(sales.bronze_products(tables.read_table(spark, base, "product_changes")))
    assert_matches_sql(sales.dim_products(changes), sales_sql.DIM_PRODUCTS_SQL, base)


def test_gold_totals_batch(spark, base):
    assert_matches_sql(sales.gold_totals_batch(spark, base), sales_sql.SALES_GOLD_TOTALS_SQL, base)


TABLE_CASES = [
    (sales.bronze_sales_table, sales_sql.BRONZE_SALES_SQL),
    (sales.sales_quarantine_table, sales_sql.SALES_QUARANTINE_SQL),
    (sales.bronze_customers_table, sales_sql.BRONZE_CUSTOMERS_SQL),
    (sales.bronze_products_table, sales_sql.BRONZE_PRODUCTS_SQL),
    (sales.fact_sales_table, sales_sql.FACT_SALES_SQL),
    (sales.silver_customers_table, sales_sql.SILVER_CUSTOMERS_SQL),
    (sales.silver_products_table, sales_sql.SILVER_PRODUCTS_SQL),
    (sales.dim_customers_table, sales_sql.DIM_CUSTOMERS_SQL),
    (sales.dim_products_table, sales_sql.DIM_PRODUCTS_SQL),
    (sales.sales_gold_totals, sales_sql.SALES_GOLD_TOTALS_SQL),
    (sales.expectation_report, sales_sql.EXPECTATION_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", TABLE_CASES, ids=[c[0].__name__ for c in TABLE_CASES])
def test_pipeline_tables(spark, job, sql):
    from conftest import data_dir

    assert_matches_sql(job(spark, data_dir("odd")), sql, data_dir("odd"))


def test_rule_counts(spark):
    from conftest import data_dir, duck_rows

    base = data_dir("odd")
    pipeline = sales.run_flows(spark, base, sales.SALES_FEEDS, bronze_only=True)
    got = {r.rule: r.failed for r in pipeline.rule_counts().collect()}
    _, rows = duck_rows(
        "SELECT count(*) FILTER (WHERE sales_id IS NULL), count(*) FILTER (WHERE NOT coalesce(price_per_unit > 0, false)), "
        "count(*) FILTER (WHERE NOT coalesce(quantity > 0, false)) "
        "FROM (SELECT * FROM east_sales UNION ALL SELECT * FROM west_sales)", base)
    assert got == dict(zip(["valid_id", "valid_price", "valid_quanity"], rows[0]))
