"""Reference SQL (DuckDB dialect) for the sales tables and reports.

Each constant states in plain SQL what one sales job returns, over the
source tables registered as views under their own names.  The tests run
these statements in DuckDB and compare them with the Spark jobs.  Output
timestamps are converted to zone-less UTC values, money is cast to the
exact decimal type the Spark job returns.
"""

# Shared building blocks, in dependency order.
_VALID_SALES = """
valid_sales AS (
  SELECT sales_id, customer_id, product_id, quantity, price_per_unit, created_at
  FROM (SELECT * FROM east_sales UNION ALL SELECT * FROM west_sales)
  WHERE sales_id IS NOT NULL AND coalesce(price_per_unit > 0, false)
    AND coalesce(quantity > 0, false) AND created_at IS NOT NULL
),
fact AS (
  SELECT sales_id, customer_id, product_id, quantity, price_per_unit, created_at,
         CAST(price_per_unit * quantity AS DECIMAL(21,2)) AS total_amt
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY sales_id
      ORDER BY created_at DESC, customer_id DESC NULLS LAST, product_id DESC NULLS LAST,
               quantity DESC NULLS LAST, price_per_unit DESC NULLS LAST) AS rn
    FROM valid_sales)
  WHERE rn = 1
)"""

_CUSTOMER_ROWS = """
customer_rows AS (
  SELECT customer_id, customer_name, region || ' region' AS region, updated_at
  FROM customer_updates WHERE customer_id IS NOT NULL
),
customer_seq AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, updated_at
      ORDER BY customer_name DESC NULLS LAST, region DESC NULLS LAST) AS rn
    FROM customer_rows) WHERE rn = 1
),
silver_customers AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) AS rn
    FROM customer_seq) WHERE rn = 1
)"""

_PRODUCT_ROWS = """
product_rows AS (
  SELECT product_id, product_name, category, CAST(round(price, 1) AS DECIMAL(10,1)) AS price,
         is_discontinued, updated_at
  FROM product_changes WHERE product_id IS NOT NULL
),
product_seq AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, updated_at
      ORDER BY product_name DESC NULLS LAST, category DESC NULLS LAST, price DESC NULLS LAST,
               is_discontinued DESC NULLS LAST) AS rn
    FROM product_rows) WHERE rn = 1
),
silver_products AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC) AS rn
    FROM product_seq) WHERE rn = 1
)"""

FACT_SALES_SQL = f"""
WITH {_VALID_SALES}
SELECT sales_id, customer_id, product_id, quantity, price_per_unit,
       timezone('UTC', created_at) AS created_at, total_amt
FROM fact
"""

SILVER_CUSTOMERS_SQL = f"""
WITH {_CUSTOMER_ROWS}
SELECT customer_id, customer_name, region, timezone('UTC', updated_at) AS updated_at
FROM silver_customers
"""

SILVER_PRODUCTS_SQL = f"""
WITH {_PRODUCT_ROWS}
SELECT product_id, product_name, category, price, is_discontinued,
       timezone('UTC', updated_at) AS updated_at
FROM silver_products
"""

# A version opens where the tracked values differ (null-safely) from the
# previous kept row of the key; it ends where the next version starts.
DIM_CUSTOMERS_SQL = f"""
WITH {_CUSTOMER_ROWS},
marked AS (
  SELECT *, lag(customer_name) OVER w AS p_name, lag(region) OVER w AS p_region,
         lag(updated_at) OVER w AS p_seq
  FROM customer_seq WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at)
),
versions AS (
  SELECT customer_id, customer_name, region, updated_at FROM marked
  WHERE p_seq IS NULL OR customer_name IS DISTINCT FROM p_name OR region IS DISTINCT FROM p_region
)
SELECT customer_id, customer_name, region, timezone('UTC', updated_at) AS updated_at,
       timezone('UTC', updated_at) AS __START_AT,
       timezone('UTC', lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at)) AS __END_AT
FROM versions
"""

DIM_PRODUCTS_SQL = f"""
WITH {_PRODUCT_ROWS},
marked AS (
  SELECT *, lag(product_name) OVER w AS p_name, lag(category) OVER w AS p_cat,
         lag(price) OVER w AS p_price, lag(is_discontinued) OVER w AS p_disc,
         lag(updated_at) OVER w AS p_seq
  FROM product_seq WINDOW w AS (PARTITION BY product_id ORDER BY updated_at)
),
versions AS (
  SELECT product_id, product_name, category, price, is_discontinued, updated_at FROM marked
  WHERE p_seq IS NULL OR product_name IS DISTINCT FROM p_name OR category IS DISTINCT FROM p_cat
     OR price IS DISTINCT FROM p_price OR is_discontinued IS DISTINCT FROM p_disc
)
SELECT product_id, product_name, category, price, is_discontinued,
       timezone('UTC', updated_at) AS updated_at, timezone('UTC', updated_at) AS __START_AT,
       timezone('UTC', lead(updated_at) OVER (PARTITION BY product_id ORDER BY updated_at)) AS __END_AT
FROM versions
"""

SALES_GOLD_TOTALS_SQL = f"""
WITH {_VALID_SALES}, {_CUSTOMER_ROWS}, {_PRODUCT_ROWS}
SELECT c.region, p.category, CAST(sum(f.total_amt) AS DECIMAL(31,2)) AS total_sales
FROM fact f
JOIN silver_customers c ON f.customer_id = c.customer_id
JOIN silver_products p ON f.product_id = p.product_id
GROUP BY c.region, p.category
"""

_BRONZE_SALES = """
SELECT * FROM (SELECT * FROM east_sales UNION ALL SELECT * FROM west_sales)
WHERE sales_id IS NOT NULL AND coalesce(price_per_unit > 0, false) AND coalesce(quantity > 0, false)
"""

BRONZE_SALES_SQL = f"""
SELECT sales_id, customer_id, product_id, quantity, price_per_unit,
       timezone('UTC', created_at) AS created_at, timezone('UTC', ingested_at) AS ingested_at
FROM ({_BRONZE_SALES})
"""

BRONZE_CUSTOMERS_SQL = """
SELECT customer_id, customer_name, region, timezone('UTC', updated_at) AS updated_at,
       timezone('UTC', ingested_at) AS ingested_at
FROM customer_updates WHERE customer_id IS NOT NULL
"""

BRONZE_PRODUCTS_SQL = """
SELECT product_id, product_name, category, price, is_discontinued,
       timezone('UTC', updated_at) AS updated_at, timezone('UTC', ingested_at) AS ingested_at
FROM product_changes WHERE product_id IS NOT NULL
"""

SALES_QUARANTINE_SQL = """
SELECT sales_id, customer_id, product_id, quantity, price_per_unit,
       timezone('UTC', created_at) AS created_at, timezone('UTC', ingested_at) AS ingested_at,
       list_filter([CASE WHEN sales_id IS NULL THEN 'valid_id' END,
                    CASE WHEN NOT coalesce(price_per_unit > 0, false) THEN 'valid_price' END,
                    CASE WHEN NOT coalesce(quantity > 0, false) THEN 'valid_quanity' END],
                   lambda x: x IS NOT NULL) AS failed_rules
FROM (SELECT * FROM east_sales UNION ALL SELECT * FROM west_sales)
WHERE sales_id IS NULL OR NOT coalesce(price_per_unit > 0, false) OR NOT coalesce(quantity > 0, false)
"""

# ----------------------------------------------------------- reports --

CUSTOMER_SALES_TOTALS_SQL = f"""
WITH {_VALID_SALES}
SELECT customer_id, count(*) AS n_sales, CAST(sum(total_amt) AS DECIMAL(31,2)) AS revenue
FROM fact GROUP BY customer_id
"""

SALES_ORPHANS_SQL = f"""
WITH {_VALID_SALES},
kc AS (SELECT DISTINCT customer_id FROM customer_updates WHERE customer_id IS NOT NULL),
kp AS (SELECT DISTINCT product_id FROM product_changes WHERE product_id IS NOT NULL)
SELECT f.sales_id, f.customer_id, f.product_id,
       CASE WHEN kc.customer_id IS NULL AND kp.product_id IS NULL THEN 'both'
            WHEN kc.customer_id IS NULL THEN 'customer' ELSE 'product' END AS missing
FROM fact f LEFT JOIN kc ON f.customer_id = kc.customer_id
            LEFT JOIN kp ON f.product_id = kp.product_id
WHERE kc.customer_id IS NULL OR kp.product_id IS NULL
"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
WITH {_VALID_SALES}, {_PRODUCT_ROWS},
rev AS (SELECT product_id, CAST(sum(total_amt) AS DECIMAL(31,2)) AS revenue FROM fact GROUP BY product_id),
ranked AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, product_id ASC NULLS LAST) AS position FROM rev)
SELECT CAST(position AS INTEGER) AS position, r.product_id, p.product_name, r.revenue
FROM ranked r LEFT JOIN silver_products p ON r.product_id = p.product_id
WHERE position <= 10
"""

CUSTOMER_RUNNING_REVENUE_SQL = f"""
WITH {_VALID_SALES}
SELECT sales_id, customer_id, timezone('UTC', created_at) AS created_at, total_amt,
       CAST(sum(total_amt) OVER (PARTITION BY customer_id ORDER BY created_at, sales_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(31,2)) AS running_amt,
       CAST(sum(total_amt) OVER (PARTITION BY customer_id) AS DECIMAL(31,2)) AS customer_amt
FROM fact
"""

LATEST_SALE_PER_CUSTOMER_SQL = f"""
WITH {_VALID_SALES}
SELECT customer_id, sales_id, timezone('UTC', created_at) AS created_at, total_amt FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC, sales_id DESC) AS rn
  FROM fact) WHERE rn = 1
"""

CUSTOMERS_WITHOUT_SALES_SQL = f"""
WITH {_VALID_SALES}, {_CUSTOMER_ROWS}
SELECT customer_id, customer_name, region, timezone('UTC', updated_at) AS updated_at
FROM silver_customers c
WHERE NOT EXISTS (SELECT 1 FROM fact f WHERE f.customer_id = c.customer_id)
"""

BULK_BUYERS_SQL = f"""
WITH {_VALID_SALES}, {_CUSTOMER_ROWS}
SELECT customer_id, customer_name, region, timezone('UTC', updated_at) AS updated_at
FROM silver_customers c
WHERE EXISTS (SELECT 1 FROM fact f WHERE f.customer_id = c.customer_id AND f.quantity >= 20)
"""

CUSTOMER_SALES_SUMMARY_SQL = f"""
WITH {_VALID_SALES}, {_CUSTOMER_ROWS}
SELECT c.customer_id, c.customer_name, c.region, count(f.sales_id) AS n_sales,
       CAST(coalesce(sum(f.total_amt), 0) AS DECIMAL(31,2)) AS revenue
FROM silver_customers c LEFT JOIN fact f ON f.customer_id = c.customer_id
GROUP BY c.customer_id, c.customer_name, c.region
"""

CATEGORY_ZONE_PIVOT_SQL = f"""
WITH {_VALID_SALES}, {_PRODUCT_ROWS},
zoned AS (
  SELECT f.*, CASE WHEN f.sales_id IN (SELECT sales_id FROM east_sales) THEN 'east' ELSE 'west' END AS zone
  FROM fact f)
SELECT p.category,
       CAST(sum(total_amt) FILTER (WHERE zone = 'east') AS DECIMAL(31,2)) AS east_sales,
       CAST(sum(total_amt) FILTER (WHERE zone = 'west') AS DECIMAL(31,2)) AS west_sales
FROM zoned z JOIN silver_products p ON z.product_id = p.product_id
GROUP BY p.category
"""

CUSTOMER_SCD1_IGNORE_NULLS_SQL = """
WITH rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT customer_id, customer_name, region, updated_at,
           row_number() OVER (PARTITION BY customer_id, updated_at
             ORDER BY customer_name DESC NULLS LAST, region DESC NULLS LAST) AS rn
    FROM customer_updates WHERE customer_id IS NOT NULL) WHERE rn = 1)
SELECT customer_id, arg_max(customer_name, updated_at) FILTER (WHERE customer_name IS NOT NULL) AS customer_name,
       arg_max(region, updated_at) FILTER (WHERE region IS NOT NULL) AS region,
       timezone('UTC', max(updated_at)) AS updated_at
FROM rows GROUP BY customer_id
"""

CUSTOMER_SCD2_REGION_HISTORY_SQL = """
WITH rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT customer_id, customer_name, region, updated_at,
           row_number() OVER (PARTITION BY customer_id, updated_at
             ORDER BY customer_name DESC NULLS LAST, region DESC NULLS LAST) AS rn
    FROM customer_updates WHERE customer_id IS NOT NULL) WHERE rn = 1),
marked AS (
  SELECT *, CASE WHEN lag(updated_at) OVER w IS NULL OR region IS DISTINCT FROM lag(region) OVER w
                 THEN 1 ELSE 0 END AS opens
  FROM rows WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at)),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY customer_id ORDER BY updated_at
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ver
  FROM marked),
versions AS (
  SELECT customer_id, ver, arg_max_null(customer_name, updated_at) AS customer_name,
         arg_min_null(region, updated_at) AS region, min(updated_at) AS start_at
  FROM numbered GROUP BY customer_id, ver)
SELECT customer_id, customer_name, region, timezone('UTC', start_at) AS updated_at,
       timezone('UTC', start_at) AS __START_AT,
       timezone('UTC', lead(start_at) OVER (PARTITION BY customer_id ORDER BY start_at)) AS __END_AT
FROM versions
"""

ACTIVE_CATALOG_WITH_DELETES_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id
    ORDER BY updated_at DESC, product_name DESC NULLS LAST, category DESC NULLS LAST,
             price DESC NULLS LAST, is_discontinued DESC NULLS LAST) AS rn
  FROM product_changes WHERE product_id IS NOT NULL)
SELECT product_id, product_name, category, price, is_discontinued, timezone('UTC', updated_at) AS updated_at
FROM ranked WHERE rn = 1 AND is_discontinued IS DISTINCT FROM true
"""

SALES_CLUSTERED_LAYOUT_SQL = """
SELECT sales_id, customer_id, product_id, quantity, price_per_unit,
       timezone('UTC', created_at) AS created_at, timezone('UTC', ingested_at) AS ingested_at
FROM east_sales
WHERE customer_id BETWEEN 100000000 AND 100000999
  AND created_at >= TIMESTAMPTZ '2025-08-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-08-15 00:00:00+00'
"""

EAST_SALES_SQL = """
SELECT sales_id, customer_id, product_id, quantity, price_per_unit,
       timezone('UTC', created_at) AS created_at, timezone('UTC', ingested_at) AS ingested_at
FROM east_sales
"""

EXPECTATION_REPORT_SQL = """
WITH s AS (SELECT * FROM east_sales UNION ALL SELECT * FROM west_sales)
SELECT 'bronze_sales' AS dataset, 'valid_id' AS rule, count(*) AS checked,
       count(*) FILTER (WHERE sales_id IS NULL) AS failed FROM s
UNION ALL SELECT 'bronze_sales', 'valid_price', count(*),
       count(*) FILTER (WHERE NOT coalesce(price_per_unit > 0, false)) FROM s
UNION ALL SELECT 'bronze_sales', 'valid_quanity', count(*),
       count(*) FILTER (WHERE NOT coalesce(quantity > 0, false)) FROM s
UNION ALL SELECT 'bronze_customers', 'valid_id', count(*),
       count(*) FILTER (WHERE customer_id IS NULL) FROM customer_updates
UNION ALL SELECT 'bronze_products', 'valid_id', count(*),
       count(*) FILTER (WHERE product_id IS NULL) FROM product_changes
"""
