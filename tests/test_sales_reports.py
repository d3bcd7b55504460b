"""Sales reports and dimension-log variants against their reference SQL."""

from __future__ import annotations

import pytest

from retailflow.plans import sales_reports as r
from retailflow.plans import sales_sql as q

from conftest import assert_matches_sql

CASES = [
    (r.customer_sales_totals, q.CUSTOMER_SALES_TOTALS_SQL),
    (r.sales_orphans, q.SALES_ORPHANS_SQL),
    (r.top_products_by_revenue, q.TOP_PRODUCTS_BY_REVENUE_SQL),
    (r.customer_running_revenue, q.CUSTOMER_RUNNING_REVENUE_SQL),
    (r.latest_sale_per_customer, q.LATEST_SALE_PER_CUSTOMER_SQL),
    (r.customers_without_sales, q.CUSTOMERS_WITHOUT_SALES_SQL),
    (r.bulk_buyers, q.BULK_BUYERS_SQL),
    (r.customer_sales_summary, q.CUSTOMER_SALES_SUMMARY_SQL),
    (r.category_zone_pivot, q.CATEGORY_ZONE_PIVOT_SQL),
    (r.customer_scd1_ignore_nulls, q.CUSTOMER_SCD1_IGNORE_NULLS_SQL),
    (r.customer_scd2_region_history, q.CUSTOMER_SCD2_REGION_HISTORY_SQL),
    (r.active_catalog_with_deletes, q.ACTIVE_CATALOG_WITH_DELETES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, base, job, sql):
    assert_matches_sql(job(spark, base), sql, base)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_on_odd_rows(spark, job, sql):
    from conftest import data_dir

    assert_matches_sql(job(spark, data_dir("odd")), sql, data_dir("odd"))
