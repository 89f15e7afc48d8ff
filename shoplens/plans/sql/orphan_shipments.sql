-- Shipment rows whose order never appears in the orders feed.
SELECT * FROM feed_shipment_deliveries s
WHERE NOT EXISTS (SELECT 1 FROM feed_orders o WHERE o.order_id = s.order_id)
