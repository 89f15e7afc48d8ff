-- The shipments snapshot for each as-of day from 2022-08-01 to 2022-09-05,
-- stored under the following day.
WITH pairs AS (
  SELECT o.order_date, s.shipment_date, s.delivery_date
  FROM feed_shipment_deliveries s JOIN feed_orders o ON o.order_id = s.order_id
), days AS (
  SELECT CAST(d AS DATE) AS as_of FROM range(DATE '2022-08-01', DATE '2022-09-06', INTERVAL 1 DAY) t(d)
)
SELECT CAST(days.as_of + 1 AS DATE) AS ingestion_date,
  CAST((SELECT count(*) FROM pairs WHERE delivery_date IS NULL AND shipment_date IS NOT NULL
          AND shipment_date - order_date >= 6) AS INTEGER) AS tt_late_shipments,
  CAST((SELECT count(*) FROM pairs p WHERE p.shipment_date IS NULL AND p.delivery_date IS NULL
          AND days.as_of - p.order_date = 15) AS INTEGER) AS tt_undelivered_items
FROM days
WHERE (SELECT count(*) FROM pairs) > 0
