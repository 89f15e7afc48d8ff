-- Pairs per whole-day lag from order to shipment and from shipment to delivery.
WITH p AS (
  SELECT o.order_date, s.shipment_date, s.delivery_date
  FROM feed_shipment_deliveries s JOIN feed_orders o ON o.order_id = s.order_id)
SELECT 'ship_lag' AS stage, CAST(shipment_date - order_date AS INTEGER) AS days, count(*) AS pairs
FROM p WHERE shipment_date IS NOT NULL AND order_date IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'delivery_lag', CAST(delivery_date - shipment_date AS INTEGER), count(*)
FROM p WHERE delivery_date IS NOT NULL AND shipment_date IS NOT NULL GROUP BY 2
