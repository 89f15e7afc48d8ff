-- A version begins where a record's row differs from the one in the file before.
WITH order_states AS (
  SELECT * FROM feed_orders
  QUALIFY row_number() OVER (PARTITION BY order_id, received_at ORDER BY customer_id DESC NULLS LAST, order_date DESC NULLS LAST,
    product_id DESC NULLS LAST, unit_price DESC NULLS LAST, quantity DESC NULLS LAST, total_price DESC NULLS LAST) = 1
), order_versions AS (
  SELECT * FROM order_states
  WINDOW w AS (PARTITION BY order_id ORDER BY received_at)
  QUALIFY lag(received_at) OVER w IS NULL
    OR (lag(customer_id) OVER w, lag(order_date) OVER w, lag(product_id) OVER w, lag(unit_price) OVER w, lag(quantity) OVER w,
        lag(total_price) OVER w) IS DISTINCT FROM (customer_id, order_date, product_id, unit_price, quantity, total_price)
), shipment_states AS (
  SELECT * FROM feed_shipment_deliveries
  QUALIFY row_number() OVER (PARTITION BY shipment_id, received_at ORDER BY order_id DESC NULLS LAST,
    shipment_date DESC NULLS LAST, delivery_date DESC NULLS LAST) = 1
), shipment_versions AS (
  SELECT * FROM shipment_states
  WINDOW w AS (PARTITION BY shipment_id ORDER BY received_at)
  QUALIFY lag(received_at) OVER w IS NULL
    OR (lag(order_id) OVER w, lag(shipment_date) OVER w, lag(delivery_date) OVER w)
       IS DISTINCT FROM (order_id, shipment_date, delivery_date)
)
SELECT 'fact_orders' AS table_name, order_id AS record_id,
  CAST(row_number() OVER (PARTITION BY order_id ORDER BY received_at) AS INTEGER) AS version, received_at AS valid_from,
  lead(received_at) OVER (PARTITION BY order_id ORDER BY received_at) AS valid_to,
  order_id, customer_id, order_date, product_id, unit_price, quantity, total_price,
  CAST(NULL AS DATE) AS shipment_date, CAST(NULL AS DATE) AS delivery_date
FROM order_versions
UNION ALL
SELECT 'fact_shipment_deliveries', shipment_id,
  CAST(row_number() OVER (PARTITION BY shipment_id ORDER BY received_at) AS INTEGER), received_at,
  lead(received_at) OVER (PARTITION BY shipment_id ORDER BY received_at),
  order_id, NULL, NULL, NULL, NULL, NULL, NULL, shipment_date, delivery_date
FROM shipment_versions
