-- Rows repeated identically in the order and shipment feeds.
WITH c AS (
  SELECT 'feed_orders' AS table_name, (SELECT count(*) FROM feed_orders) AS total_rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM feed_orders)) AS distinct_rows
  UNION ALL
  SELECT 'feed_shipment_deliveries', (SELECT count(*) FROM feed_shipment_deliveries),
    (SELECT count(*) FROM (SELECT DISTINCT * FROM feed_shipment_deliveries))
)
SELECT table_name, total_rows, distinct_rows, total_rows - distinct_rows AS surplus_rows FROM c
