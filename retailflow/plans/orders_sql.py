"""Reference SQL (DuckDB dialect) for the web order analytics."""

_ORDER_COLS = (
    "order_id, user_id, order_date, product_category, price_per_unit, quantity, "
    "payment_method, order_status, batch_no"
)

MONTHLY_CATEGORY_ORDERS_SQL = """
SELECT CAST(month(order_date) AS INTEGER) AS order_month, product_category, count(order_id) AS total_orders
FROM web_orders GROUP BY 1, 2
"""

HOME_DECOR_MONTHLY_SQL = f"""
SELECT * FROM ({MONTHLY_CATEGORY_ORDERS_SQL}) WHERE product_category = 'Home Decor'
"""

PAYMENT_FLAG_SQL = f"""
SELECT {_ORDER_COLS},
  CASE WHEN payment_method LIKE '%Card' AND order_status IN ('Cancelled', 'Returned') THEN 'Card'
       WHEN payment_method IN ('PayPal', 'UPI') AND order_status IN ('Cancelled', 'Returned') THEN 'Cash'
       ELSE 'n/a' END AS payment_flag
FROM web_orders
"""

DISTINCT_PAYMENT_METHODS_SQL = "SELECT DISTINCT payment_method FROM web_orders"

# rn depends on row order only among rows equal in all three sort columns,
# and such rows are identical in the output.
PRICE_RANK_WINDOWS_SQL = """
SELECT order_id, batch_no, price_per_unit,
  CAST(row_number() OVER (ORDER BY price_per_unit DESC NULLS LAST, order_id, batch_no) AS INTEGER) AS rn,
  CAST(rank() OVER (ORDER BY price_per_unit DESC NULLS LAST) AS INTEGER) AS rank,
  CAST(dense_rank() OVER (ORDER BY price_per_unit DESC NULLS LAST) AS INTEGER) AS dense_rank
FROM web_orders
"""

PRICE_RUNNING_TOTAL_SQL = """
SELECT order_id, batch_no, price_per_unit,
  CAST(sum(price_per_unit) OVER () AS DECIMAL(20,2)) AS total,
  CAST(coalesce(sum(price_per_unit) OVER (ORDER BY price_per_unit DESC NULLS LAST, order_id, batch_no
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS DECIMAL(20,2)) AS cum_sum
FROM web_orders
"""

ORDER_DATE_FIELDS_SQL = """
SELECT order_id, order_date,
  CAST(order_date + INTERVAL 7 DAY AS DATE) AS due_date,
  CAST(order_date - INTERVAL 7 DAY AS DATE) AS prior_date,
  CAST(DATE '2025-10-01' - order_date AS INTEGER) AS age_days,
  CAST(month(order_date) AS INTEGER) AS order_month,
  strftime(order_date, '%d-%m-%Y') AS date_text
FROM web_orders
"""

ORDER_STATUS_LABELS_SQL = """
SELECT order_id, order_status,
  CASE order_status WHEN 'Delivered' THEN 'DLV' WHEN 'Shipped' THEN 'SHP' WHEN 'Pending' THEN 'PND'
                    WHEN 'Cancelled' THEN 'CNL' WHEN 'Returned' THEN 'RTN' END AS status_code
FROM web_orders
"""

RECATEGORIZE_FASHION_SQL = """
SELECT order_id, user_id, order_date,
  CASE WHEN product_category = 'Fashion' THEN 'GenZ Fashion' ELSE product_category END AS product_category,
  price_per_unit, quantity, payment_method, order_status, batch_no
FROM web_orders
"""

ORDERS_IN_CATEGORY_SQL = "SELECT * FROM web_orders WHERE product_category = 'Home Decor'"

DISCOUNTED_PRICE_SQL = """
SELECT order_id, price_per_unit, CAST(round(price_per_unit * 0.90, 2) AS DECIMAL(10,2)) AS discounted_price
FROM web_orders
"""

MASKED_ORDERS_SQL = f"""
SELECT order_id,
  CASE WHEN EXISTS (SELECT 1 FROM user_groups WHERE email = 'lin.vo@example.com' AND group_name = 'Admin')
       THEN user_id ELSE '*****' END AS user_id,
  order_date, product_category, price_per_unit, quantity, payment_method, order_status, batch_no
FROM web_orders
"""

ROW_FILTERED_ORDERS_SQL = """
SELECT * FROM web_orders o
WHERE EXISTS (SELECT 1 FROM access_map a
              WHERE a.email = 'ana.keller@example.com' AND a.payment_category = o.payment_method)
"""

ORDERS_UPSERT_DROPS_SQL = """
SELECT order_id, user_id, order_date, product_category, price_per_unit, quantity, payment_method,
       order_status, batch_no
FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY batch_no DESC,
     order_status DESC NULLS LAST, payment_method DESC NULLS LAST, price_per_unit DESC NULLS LAST,
     quantity DESC NULLS LAST, user_id DESC NULLS LAST, order_date DESC NULLS LAST,
     product_category DESC NULLS LAST) AS rn
  FROM web_orders)
WHERE rn = 1
"""

WEB_ORDERS_SQL = "SELECT * FROM web_orders"

DELIVERED_ORDERS_VIEW_SQL = "SELECT * FROM web_orders WHERE order_status = 'Delivered'"

ORDERS_PARTITIONED_EXPORT_SQL = "SELECT * FROM web_orders WHERE order_date = DATE '2025-08-15'"

ORDERS_TABLE_DESCRIBE_SQL = """
SELECT CAST(position AS INTEGER) AS position, col_name, data_type FROM (VALUES (1, 'order_id', 'bigint'), (2, 'user_id', 'string'), (3, 'order_date', 'date'),
  (4, 'product_category', 'string'), (5, 'price_per_unit', 'decimal(10,2)'), (6, 'quantity', 'int'),
  (7, 'payment_method', 'string'), (8, 'order_status', 'string'), (9, 'batch_no', 'int'))
  AS t(position, col_name, data_type)
"""

ORDERS_VERSION_RESTORE_SQL = "SELECT * FROM web_orders WHERE batch_no = 1"

ORDERS_SAVE_MODES_SQL = """
WITH n AS (SELECT batch_no, count(*) AS c FROM web_orders GROUP BY batch_no)
SELECT CAST(step AS INTEGER) AS step, mode, CAST(rows AS BIGINT) AS rows FROM (VALUES
  (1, 'append', (SELECT c FROM n WHERE batch_no = 1)),
  (2, 'append', (SELECT sum(c) FROM n WHERE batch_no IN (1, 2))),
  (3, 'overwrite', (SELECT c FROM n WHERE batch_no = 3)),
  (4, 'ignore', (SELECT c FROM n WHERE batch_no = 3)),
  (5, 'error', (SELECT c FROM n WHERE batch_no = 3))) AS t(step, mode, rows)
"""

# Version 0 loads drop 1, version 1 renames Fashion, version 2 upserts the
# latest row per order id of drop 2.  Differences compare distinct rows.
ORDERS_VERSION_HISTORY_SQL = """
WITH v0 AS (SELECT * FROM web_orders WHERE batch_no = 1),
v1 AS (SELECT * REPLACE (CASE WHEN product_category = 'Fashion' THEN 'GenZ Fashion'
                              ELSE product_category END AS product_category) FROM v0),
d2 AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY order_status DESC NULLS LAST,
    payment_method DESC NULLS LAST, price_per_unit DESC NULLS LAST, quantity DESC NULLS LAST,
    user_id DESC NULLS LAST, order_date DESC NULLS LAST, product_category DESC NULLS LAST) AS rn
  FROM web_orders WHERE batch_no = 2) WHERE rn = 1),
v2 AS (SELECT * FROM v1 WHERE order_id NOT IN (SELECT order_id FROM d2) UNION ALL SELECT * FROM d2),
diff AS (
  SELECT 1 AS version, 'new' AS side, * FROM (SELECT * FROM v1 EXCEPT SELECT * FROM v0)
  UNION ALL SELECT 1, 'old', * FROM (SELECT * FROM v0 EXCEPT SELECT * FROM v1)
  UNION ALL SELECT 2, 'new', * FROM (SELECT * FROM v2 EXCEPT SELECT * FROM v1)
  UNION ALL SELECT 2, 'old', * FROM (SELECT * FROM v1 EXCEPT SELECT * FROM v2)
),
per_key AS (
  SELECT version, order_id, count(*) FILTER (WHERE side = 'new') AS a, count(*) FILTER (WHERE side = 'old') AS r
  FROM diff GROUP BY version, order_id
),
counts AS (
  SELECT version,
    count(*) FILTER (WHERE a > 0 AND r > 0) AS rows_changed,
    coalesce(sum(a) FILTER (WHERE a = 0 OR r = 0), 0) AS rows_added,
    coalesce(sum(r) FILTER (WHERE a = 0 OR r = 0), 0) AS rows_removed
  FROM per_key GROUP BY version
),
versions AS (
  SELECT 0 AS version, 'load' AS operation, (SELECT count(*) FROM v0) AS num_rows
  UNION ALL SELECT 1, 'update', (SELECT count(*) FROM v1)
  UNION ALL SELECT 2, 'upsert', (SELECT count(*) FROM v2)
)
SELECT CAST(v.version AS INTEGER) AS version, v.operation, CAST(v.num_rows AS BIGINT) AS num_rows,
       CAST(coalesce(c.rows_added, 0) AS BIGINT) AS rows_added,
       CAST(coalesce(c.rows_removed, 0) AS BIGINT) AS rows_removed,
       CAST(coalesce(c.rows_changed, 0) AS BIGINT) AS rows_changed
FROM versions v LEFT JOIN counts c USING (version)
"""
