"""SQL (DuckDB) that states what the customer jobs return; the tests compare them."""

from __future__ import annotations

from .revenue_sql import SALES_REPLICA_FROM_LOG_SQL
from .sales_sql import FACT_SALES_SQL, SILVER_CUSTOMERS_SQL, SILVER_PRODUCTS_SQL

CUSTOMER_360_SQL = f"""
WITH bought AS (
  SELECT customer_id, 'store' AS channel, total_amt::DOUBLE AS amount, created_at AS bought_at FROM ({FACT_SALES_SQL})
  UNION ALL
  SELECT customer_id, 'till', coalesce(quantity * price_per_unit, 0)::DOUBLE, changed_at FROM ({SALES_REPLICA_FROM_LOG_SQL})
  UNION ALL
  SELECT customer.customer_id, 'app',
         coalesce(list_sum(list_transform(items, lambda i: coalesce(i.quantity * i.price, 0))), 0), timezone('UTC', received_at)
  FROM (SELECT DISTINCT ON (order_id) * FROM app_orders)),
totals AS (
  SELECT customer_id, count(*) FILTER (channel = 'store') AS store_purchases, count(*) FILTER (channel = 'till') AS till_purchases,
         count(*) FILTER (channel = 'app') AS app_purchases, sum(amount) AS revenue, median(amount) AS typical_purchase,
         max(bought_at) AS last_purchase
  FROM bought WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT customer_id, customer_name, region, coalesce(store_purchases, 0) AS store_purchases,
       coalesce(till_purchases, 0) AS till_purchases, coalesce(app_purchases, 0) AS app_purchases,
       coalesce(revenue, 0) AS revenue, typical_purchase, last_purchase
FROM ({SILVER_CUSTOMERS_SQL}) FULL JOIN totals USING (customer_id)
"""

SALES_WITH_NAMES_SQL = f"""
SELECT f.sales_id, f.customer_id, f.product_id, f.created_at, f.total_amt, c.customer_name, c.region, p.product_name, p.category
FROM ({FACT_SALES_SQL}) f
LEFT JOIN ({SILVER_CUSTOMERS_SQL}) c ON f.customer_id = c.customer_id
LEFT JOIN ({SILVER_PRODUCTS_SQL}) p ON f.product_id = p.product_id
"""

CUSTOMER_RETENTION_COHORTS_SQL = f"""
WITH bought AS (
  SELECT customer_id, date_trunc('month', created_at)::DATE AS month, total_amt FROM ({FACT_SALES_SQL}) WHERE customer_id IS NOT NULL),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM bought GROUP BY customer_id)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_later, count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) / (SELECT count(*) FROM cohorts c WHERE c.cohort_month = cohorts.cohort_month) AS retention,
       sum(total_amt)::DECIMAL(31,2) AS revenue
FROM bought JOIN cohorts USING (customer_id) GROUP BY cohort_month, month
"""
