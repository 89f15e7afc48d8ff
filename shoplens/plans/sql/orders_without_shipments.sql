-- Orders that no shipment row names.
SELECT order_id, count(*) AS order_rows, max(order_date) AS latest_order_date
FROM feed_orders o
WHERE NOT EXISTS (SELECT 1 FROM feed_shipment_deliveries s WHERE s.order_id = o.order_id)
GROUP BY order_id
