-- Every shipment-order pair with its late and undelivered-at-15-days flags.
SELECT s.shipment_id, s.order_id, o.order_date, s.shipment_date, s.delivery_date,
  coalesce(s.delivery_date IS NULL AND s.shipment_date IS NOT NULL
           AND s.shipment_date - o.order_date >= 6, false) AS is_late,
  coalesce(s.shipment_date IS NULL AND s.delivery_date IS NULL
           AND DATE '2022-09-05' - o.order_date = 15, false) AS is_undelivered
FROM feed_shipment_deliveries s JOIN feed_orders o ON o.order_id = s.order_id
