"""SQL (DuckDB) that states what the revenue and upkeep jobs return; the tests compare them."""

from __future__ import annotations

from .orders_sql import ORDERS_UPSERT_DROPS_SQL
from .sales_sql import ACTIVE_CATALOG_WITH_DELETES_SQL, DIM_CUSTOMERS_SQL, DIM_PRODUCTS_SQL, FACT_SALES_SQL

ORDERS_DAILY_REVENUE_RUNNING_SQL = f"""
WITH daily AS (
  SELECT order_date, product_category, coalesce(sum(price_per_unit * quantity), 0)::DECIMAL(31,2) AS revenue
  FROM ({ORDERS_UPSERT_DROPS_SQL}) GROUP BY ALL)
SELECT *, (sum(revenue) OVER (PARTITION BY product_category, date_trunc('month', order_date) ORDER BY order_date))::DECIMAL(31,2)
  AS running_revenue
FROM daily
"""

SALES_BY_REGION_AT_SALE_TIME_SQL = f"""
SELECT date_trunc('month', f.created_at)::DATE AS sale_month, c.region, p.category, count(*) AS n_sales,
       sum(f.total_amt)::DECIMAL(31,2) AS total_sales
FROM ({FACT_SALES_SQL}) f
JOIN ({DIM_CUSTOMERS_SQL}) c ON f.customer_id = c.customer_id
  AND c.__START_AT <= f.created_at AND (c.__END_AT IS NULL OR c.__END_AT > f.created_at)
JOIN ({DIM_PRODUCTS_SQL}) p ON f.product_id = p.product_id
  AND p.__START_AT <= f.created_at AND (p.__END_AT IS NULL OR p.__END_AT > f.created_at)
GROUP BY ALL
"""

# Amounts are rounded, since sums of doubles depend on their order.
CHANNEL_MONTHLY_REVENUE_SQL = f"""
WITH amounts AS (
  SELECT strftime(created_at, '%Y-%m') AS month, 'store' AS channel, total_amt::DOUBLE AS amount FROM ({FACT_SALES_SQL})
  UNION ALL
  SELECT strftime(order_date, '%Y-%m'), 'web', (price_per_unit * quantity)::DOUBLE FROM ({ORDERS_UPSERT_DROPS_SQL})
  UNION ALL
  SELECT strftime(timezone('UTC', try_cast(order_timestamp AS TIMESTAMPTZ)), '%Y-%m'), 'app',
         list_sum(list_transform(items, lambda i: i.quantity * i.price))
  FROM (SELECT DISTINCT ON (order_id) * FROM app_orders))
SELECT month, channel, count(*) AS orders, round(sum(coalesce(amount, 0)), 2) AS revenue,
       round(sum(coalesce(amount, 0)) / count(*), 6) AS average_order
FROM amounts GROUP BY ALL
"""

ORDERS_EXPORT_CLEAN_SQL = """
SELECT order_id, user_id, order_date, coalesce(product_category, 'Not Available') AS product_category, price_per_unit,
       quantity, coalesce(payment_method, 'Not Available') AS payment_method,
       coalesce(order_status, 'Not Available') AS order_status, batch_no
FROM web_orders WHERE order_date IS NOT NULL AND price_per_unit IS NOT NULL
"""

ORDER_STATUS_BOARD_SQL = "SELECT lower(order_status) AS status, count(*) AS count FROM web_orders GROUP BY ALL"

SALES_REPLICA_FROM_LOG_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sales_id ORDER BY changed_at DESC, (operation = 'DELETE') DESC,
    customer_id DESC NULLS LAST, product_id DESC NULLS LAST, quantity DESC NULLS LAST, price_per_unit DESC NULLS LAST) AS rn
  FROM sales_changes WHERE sales_id IS NOT NULL AND operation <> 'TRUNCATE')
SELECT sales_id, customer_id, product_id, quantity, price_per_unit, timezone('UTC', changed_at) AS changed_at
FROM ranked WHERE rn = 1 AND operation <> 'DELETE'
  AND changed_at > coalesce((SELECT max(changed_at) FROM sales_changes WHERE operation = 'TRUNCATE'), '-infinity'::TIMESTAMPTZ)
"""


def _catalog(before: str) -> str:
    return ACTIVE_CATALOG_WITH_DELETES_SQL.replace("FROM product_changes WHERE", f"FROM product_changes WHERE {before}")


SNAPSHOT_DIFF_SQL = f"""
WITH copies AS (
  SELECT product_id, product_name, category, price, is_discontinued, updated_at,
         count(*) FILTER (WHERE v = 1) AS old_copies, count(*) FILTER (WHERE v = 3) AS new_copies
  FROM (SELECT *, 1 AS v FROM ({_catalog("ingested_at < TIMESTAMPTZ '2025-06-01 00:00:00+00' AND")})
        UNION ALL SELECT *, 3 FROM ({_catalog("")}))
  GROUP BY ALL),
keyed AS (SELECT *, sum(old_copies) OVER k AS o, sum(new_copies) OVER k AS n FROM copies WINDOW k AS (PARTITION BY product_id))
SELECT CASE WHEN o = 0 THEN 'added' WHEN n = 0 THEN 'removed' ELSE 'changed' END AS change, product_id, product_name,
       category, price, is_discontinued, updated_at, old_copies, new_copies
FROM keyed WHERE old_copies <> new_copies
"""

VIEWER_ACCESS_REPORT_SQL = """
SELECT email,
       (SELECT count(*) FROM web_orders WHERE payment_method IN
          (SELECT payment_category FROM access_map a WHERE a.email = v.email)) AS visible_orders,
       EXISTS (SELECT 1 FROM user_groups g WHERE g.email = v.email AND group_name = 'Admin') AS sees_buyers
FROM (SELECT email FROM access_map UNION SELECT email FROM user_groups) v
"""
