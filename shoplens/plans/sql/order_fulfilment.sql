-- Current orders with the state of their current shipments.
WITH o AS (
  SELECT * FROM feed_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC NULLS LAST, customer_id DESC NULLS LAST,
    order_date DESC NULLS LAST, product_id DESC NULLS LAST, unit_price DESC NULLS LAST,
    quantity DESC NULLS LAST, total_price DESC NULLS LAST) = 1
), s AS (
  SELECT * FROM feed_shipment_deliveries
  QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY received_at DESC NULLS LAST,
    order_id DESC NULLS LAST, shipment_date DESC NULLS LAST, delivery_date DESC NULLS LAST) = 1
)
SELECT o.order_id, any_value(o.customer_id) AS customer_id, any_value(o.product_id) AS product_id,
  any_value(o.order_date) AS order_date, count(s.shipment_id) AS shipments, count(s.shipment_date) AS shipped,
  count(s.delivery_date) AS delivered, count(*) FILTER (WHERE s.shipment_date - o.order_date >= 6) AS shipped_late,
  min(s.shipment_date) AS first_shipment_date, max(s.delivery_date) AS last_delivery_date
FROM o LEFT JOIN s USING (order_id) GROUP BY o.order_id
