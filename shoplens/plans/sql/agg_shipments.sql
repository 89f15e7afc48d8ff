-- Late shipments and undelivered items (order exactly 15 days old on 2022-09-05)
-- over shipment-order pairs; no row when no pair exists.
WITH pairs AS (
  SELECT o.order_date, s.shipment_date, s.delivery_date
  FROM feed_shipment_deliveries s JOIN feed_orders o ON o.order_id = s.order_id
)
SELECT CURRENT_DATE AS ingestion_date,
  CAST(count(*) FILTER (WHERE delivery_date IS NULL AND shipment_date IS NOT NULL
                          AND shipment_date - order_date >= 6) AS INTEGER) AS tt_late_shipments,
  CAST(count(*) FILTER (WHERE shipment_date IS NULL AND delivery_date IS NULL
                          AND DATE '2022-09-05' - order_date = 15) AS INTEGER) AS tt_undelivered_items
FROM pairs
HAVING count(*) > 0
