"""SQL (DuckDB) that states what the sales history jobs return; the tests compare them."""

from __future__ import annotations

from .sales_sql import BRONZE_SALES_SQL

# Every load sees all rows that arrived until its end.
DAILY_REVENUE_RESTATEMENTS_SQL = f"""
WITH arrived AS (
  SELECT *, date_trunc('week', ingested_at) AS load FROM ({BRONZE_SALES_SQL}) WHERE created_at IS NOT NULL),
loads AS (SELECT DISTINCT load FROM arrived),
facts AS (
  SELECT loads.load, sales_id, created_at::DATE AS sale_date, price_per_unit * quantity AS amount
  FROM loads JOIN arrived ON arrived.load <= loads.load
  QUALIFY row_number() OVER (PARTITION BY loads.load, sales_id ORDER BY created_at DESC, customer_id DESC NULLS LAST,
    product_id DESC NULLS LAST, quantity DESC NULLS LAST, price_per_unit DESC NULLS LAST) = 1),
begun AS (SELECT sale_date, min(load) AS begun FROM facts GROUP BY sale_date),
reported AS (
  SELECT sale_date, loads.load, begun, coalesce(sum(amount), 0)::DECIMAL(31,2) AS revenue
  FROM begun JOIN loads ON loads.load >= begun LEFT JOIN facts USING (load, sale_date) GROUP BY ALL),
compared AS (SELECT *, lag(revenue) OVER (PARTITION BY sale_date ORDER BY load) AS before FROM reported)
SELECT sale_date, min_by(revenue, load) AS first_revenue, max_by(revenue, load) AS final_revenue,
       count(*) FILTER (before <> revenue) AS restatements
FROM compared GROUP BY sale_date
"""

SALES_ARCHIVE_MANIFEST_SQL = f"""
SELECT date_trunc('month', created_at)::DATE AS sale_month, ceil(count(*) / 25000)::BIGINT AS files, count(*) AS rows,
       sum(quantity) AS units, sum(price_per_unit * quantity)::DECIMAL(31,2) AS amount,
       least(count(*), 25000) AS largest_file
FROM ({BRONZE_SALES_SQL}) GROUP BY ALL
"""
