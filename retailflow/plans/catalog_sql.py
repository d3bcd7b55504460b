"""Reference SQL (DuckDB dialect) for the product catalog jobs.

The cut-off between the two loads is 2025-08-20 (arrival time), the run
dates are 2025-08-20 and 2025-10-06.
"""

_LOADS = """
ranked AS (
  SELECT *, ingested_at < TIMESTAMPTZ '2025-08-20 00:00:00+00' AS first_load,
         row_number() OVER (PARTITION BY product_id, ingested_at < TIMESTAMPTZ '2025-08-20 00:00:00+00'
           ORDER BY updated_at DESC NULLS LAST, product_name DESC NULLS LAST, category DESC NULLS LAST,
                    price DESC NULLS LAST, is_discontinued DESC NULLS LAST, ingested_at DESC NULLS LAST) AS rn
  FROM product_changes),
l1 AS (SELECT * EXCLUDE (rn, first_load) FROM ranked WHERE rn = 1 AND first_load),
l2 AS (SELECT * EXCLUDE (rn, first_load) FROM ranked WHERE rn = 1 AND NOT first_load)"""

CATALOG_UPSERT_LATEST_SQL = f"""
WITH {_LOADS},
merged AS (
  SELECT CASE WHEN l2.product_id IS NOT NULL AND (l1.product_id IS NULL OR l1.updated_at <= l2.updated_at)
              THEN l2 ELSE l1 END AS r
  FROM (SELECT * FROM l1 WHERE product_id IS NOT NULL) l1
  FULL OUTER JOIN (SELECT * FROM l2 WHERE product_id IS NOT NULL) l2 ON l1.product_id = l2.product_id
  UNION ALL SELECT l1 FROM l1 WHERE product_id IS NULL
  UNION ALL SELECT l2 FROM l2 WHERE product_id IS NULL)
SELECT r.product_id, r.product_name, r.category, r.price, r.is_discontinued,
       timezone('UTC', r.updated_at) AS updated_at
FROM merged
"""

CATALOG_SCD2_DATED_SQL = f"""
WITH {_LOADS},
cur AS (SELECT * FROM l1),
repl AS (
  SELECT l2.* FROM l2 JOIN cur ON l2.product_id = cur.product_id
  WHERE cur.updated_at < l2.updated_at AND (
    l2.product_name IS DISTINCT FROM cur.product_name OR l2.category IS DISTINCT FROM cur.category
    OR l2.price IS DISTINCT FROM cur.price OR l2.is_discontinued IS DISTINCT FROM cur.is_discontinued
    OR l2.updated_at IS DISTINCT FROM cur.updated_at)),
fresh AS (SELECT l2.* FROM l2 WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM cur WHERE product_id IS NOT NULL))
SELECT product_id, product_name, category, price, is_discontinued, timezone('UTC', updated_at) AS updated_at,
       DATE '2025-08-20' AS start_date,
       CASE WHEN product_id IN (SELECT product_id FROM repl) THEN DATE '2025-10-06' ELSE DATE '9999-01-01' END AS end_date,
       product_id IS NULL OR product_id NOT IN (SELECT product_id FROM repl) AS is_current
FROM l1
UNION ALL
SELECT product_id, product_name, category, price, is_discontinued, timezone('UTC', updated_at),
       DATE '2025-10-06', DATE '9999-01-01', true
FROM (SELECT * FROM repl UNION ALL SELECT * FROM fresh)
"""

CATALOG_CLEAN_CHAIN_SQL = """
SELECT product_id, product_name, category, price, is_discontinued,
       timezone('UTC', updated_at) AS updated_at, timezone('UTC', ingested_at) AS ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY product_id
        ORDER BY updated_at DESC NULLS LAST, product_name DESC NULLS LAST, category DESC NULLS LAST,
                 price DESC NULLS LAST, is_discontinued DESC NULLS LAST, ingested_at DESC NULLS LAST) AS rn
      FROM product_changes)
WHERE rn = 1 AND updated_at IS NOT NULL
"""

CUSTOMER_SNAPSHOT_HISTORY_SQL = """
WITH snaps AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT customer_id, customer_name, region, updated_at,
      row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC,
                         customer_name DESC NULLS LAST, region DESC NULLS LAST) AS rn
    FROM customer_updates WHERE customer_id IS NOT NULL AND ingested_at < TIMESTAMPTZ '2025-08-20 00:00:00+00')
  WHERE rn = 1
  UNION ALL
  SELECT * EXCLUDE (rn) FROM (
    SELECT customer_id, customer_name, region, updated_at,
      row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC,
                         customer_name DESC NULLS LAST, region DESC NULLS LAST) AS rn
    FROM customer_updates WHERE customer_id IS NOT NULL)
  WHERE rn = 1),
seq AS (SELECT DISTINCT * FROM snaps),
marked AS (
  SELECT *, lag(updated_at) OVER w AS p_seq, lag(customer_name) OVER w AS p_name, lag(region) OVER w AS p_region
  FROM seq WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at)),
versions AS (
  SELECT * FROM marked
  WHERE p_seq IS NULL OR customer_name IS DISTINCT FROM p_name OR region IS DISTINCT FROM p_region)
SELECT customer_id, customer_name, region, timezone('UTC', updated_at) AS updated_at,
       timezone('UTC', updated_at) AS __START_AT,
       timezone('UTC', lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at)) AS __END_AT
FROM versions
"""

PRODUCT_CHANGES_SQL = """
SELECT product_id, product_name, category, price, is_discontinued,
       timezone('UTC', updated_at) AS updated_at, timezone('UTC', ingested_at) AS ingested_at
FROM product_changes
"""

PRODUCT_CHANGES_BEFORE_AUGUST_SQL = """
SELECT product_id, product_name, category, price, is_discontinued,
       timezone('UTC', updated_at) AS updated_at, timezone('UTC', ingested_at) AS ingested_at
FROM product_changes WHERE ingested_at < TIMESTAMPTZ '2025-08-01 00:00:00+00'
"""
