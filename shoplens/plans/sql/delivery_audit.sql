-- Each record compared with its row in the latest earlier file that holds it.
WITH records AS (
  SELECT 'feed_orders' AS table_name, order_id AS id, received_at, row_number() OVER w AS nth,
    concat_ws('|', coalesce(customer_id::VARCHAR, '-'), coalesce(order_date::VARCHAR, '-'), coalesce(product_id::VARCHAR, '-'),
              coalesce(unit_price::VARCHAR, '-'), coalesce(quantity::VARCHAR, '-'), coalesce(total_price::VARCHAR, '-')) AS state
  FROM feed_orders
  WINDOW w AS (PARTITION BY order_id, received_at ORDER BY customer_id DESC NULLS LAST, order_date DESC NULLS LAST,
    product_id DESC NULLS LAST, unit_price DESC NULLS LAST, quantity DESC NULLS LAST, total_price DESC NULLS LAST)
  UNION ALL
  SELECT 'feed_shipment_deliveries', shipment_id, received_at, row_number() OVER w,
    concat_ws('|', coalesce(order_id::VARCHAR, '-'), coalesce(shipment_date::VARCHAR, '-'), coalesce(delivery_date::VARCHAR, '-'))
  FROM feed_shipment_deliveries
  WINDOW w AS (PARTITION BY shipment_id, received_at ORDER BY order_id DESC NULLS LAST, shipment_date DESC NULLS LAST,
    delivery_date DESC NULLS LAST)
), compared AS (
  SELECT *, CASE WHEN nth = 1 THEN lag(state) OVER (PARTITION BY table_name, id, nth = 1 ORDER BY received_at) END AS before
  FROM records
)
SELECT table_name, received_at, count(*) AS file_rows,
  count(*) FILTER (WHERE nth = 1 AND before IS NULL) AS new_records,
  count(*) FILTER (WHERE nth = 1 AND before <> state) AS changed_records,
  count(*) FILTER (WHERE nth = 1 AND before = state) AS unchanged_records,
  count(*) FILTER (WHERE nth > 1) AS surplus_rows
FROM compared GROUP BY ALL
UNION ALL
SELECT 'feed_reviews', received_at, count(*), count(*), 0, 0, 0 FROM feed_reviews GROUP BY ALL
