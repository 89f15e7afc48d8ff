-- Shipment-order pairs per date anomaly.
WITH p AS (
  SELECT o.order_date, s.shipment_date, s.delivery_date
  FROM feed_shipment_deliveries s JOIN feed_orders o ON o.order_id = s.order_id)
SELECT 'delivered_before_shipped' AS anomaly,
  count(*) FILTER (WHERE delivery_date < shipment_date) AS pairs FROM p
UNION ALL SELECT 'delivered_not_shipped',
  count(*) FILTER (WHERE delivery_date IS NOT NULL AND shipment_date IS NULL) FROM p
UNION ALL SELECT 'shipped_before_ordered',
  count(*) FILTER (WHERE shipment_date < order_date) FROM p
UNION ALL SELECT 'order_date_missing', count(*) FILTER (WHERE order_date IS NULL) FROM p
