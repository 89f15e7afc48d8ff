-- Per product: shipment-order pairs, late pairs and the early and late shares.
WITH s AS (
  SELECT o.product_id, count(*) AS pairs,
    count(*) FILTER (WHERE s.delivery_date IS NULL AND s.shipment_date IS NOT NULL
                       AND s.shipment_date - o.order_date >= 6) AS late
  FROM feed_shipment_deliveries s JOIN feed_orders o ON o.order_id = s.order_id
  GROUP BY o.product_id
)
SELECT product_id, pairs, late AS late_pairs,
  CASE WHEN pairs > 0 THEN ((pairs - late) * 20000 + (pairs)) // (2 * (pairs)) / 100.0 END AS pct_early_shipments,
  CASE WHEN pairs > 0 THEN ((late) * 20000 + (pairs)) // (2 * (pairs)) / 100.0 END AS pct_late_shipments
FROM s
