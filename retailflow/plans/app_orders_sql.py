"""Reference SQL (DuckDB dialect) for the app order document jobs."""

APP_ORDERS_DEDUP_SQL = """
SELECT order_id, order_timestamp, customer, items, payment, metadata, delivery_updates,
       timezone('UTC', received_at) AS received_at
FROM (SELECT *, row_number() OVER (PARTITION BY order_id) AS rn FROM app_orders) WHERE rn = 1
"""

CUSTOMER_ORDER_LISTS_SQL = """
WITH docs AS (SELECT DISTINCT customer.customer_id AS customer_id, order_id,
                     coalesce(len(items), 0) AS n FROM app_orders)
SELECT customer_id, list_sort(list(order_id)) AS order_ids, count(*) AS n_orders,
       CAST(sum(n) AS BIGINT) AS n_items
FROM docs GROUP BY customer_id
"""

ORDER_ITEM_FLAGS_SQL = """
WITH docs AS (SELECT DISTINCT ON (order_id) order_id, items FROM app_orders)
SELECT order_id, CAST(coalesce(len(items), 0) AS INTEGER) AS n_items,
       items[2].item_id AS second_item_id,
       coalesce(len(list_filter(items, lambda x: x.item_id = 'I500')) > 0, false) AS has_item
FROM docs
"""

APP_ORDERS_FLATTEN_BATCH_SQL = """
SELECT customer.customer_id AS customer_id, customer.email AS email, customer.address.city AS city,
       customer.address.country AS country, customer.name AS name, d AS delivery_update,
       i.item_id AS item_id, i.price AS price, i.product_name AS product_name, i.quantity AS quantity,
       order_id, order_timestamp, payment.amount AS amount, payment.currency AS currency,
       payment.method AS method
FROM app_orders, unnest(delivery_updates) AS u(d), unnest(items) AS t(i)
"""

APP_ORDERS_STREAM_FLATTEN_SQL = """
SELECT order_id, order_timestamp, customer.customer_id AS customer_id, customer.name AS name,
       customer.email AS email, customer.address.city AS city, customer.address.postal_code AS postal_code,
       customer.address.country AS country, i.item_id AS item_id, i.product_name AS product_name,
       i.quantity AS quantity, i.price AS price, payment.method AS method,
       payment.transaction_id AS transaction_id, metadata
FROM app_orders LEFT JOIN LATERAL (
  SELECT unnest(CASE WHEN len(items) > 0 THEN items ELSE [NULL] END) AS i) ON true
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH named AS (
  SELECT DISTINCT order_id, item.product_name AS product
  FROM (SELECT DISTINCT ON (order_id) order_id, items FROM app_orders), unnest(items) AS t(item)
  WHERE item.product_name IS NOT NULL),
single AS (SELECT product, count(*) AS orders FROM named GROUP BY product),
pairs AS (
  SELECT a.product AS product_a, b.product AS product_b, count(*) AS orders
  FROM named a JOIN named b ON a.order_id = b.order_id AND a.product < b.product GROUP BY ALL)
SELECT product_a, product_b, pairs.orders, a.orders AS orders_a, b.orders AS orders_b,
       pairs.orders * (SELECT count(DISTINCT order_id) FROM named)::DOUBLE / (a.orders * b.orders) AS lift
FROM pairs JOIN single a ON a.product = product_a JOIN single b ON b.product = product_b
"""
