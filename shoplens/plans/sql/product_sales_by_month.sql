-- Sales per product and month over the current orders.
WITH o AS (
  SELECT * FROM feed_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC NULLS LAST, customer_id DESC NULLS LAST,
    order_date DESC NULLS LAST, product_id DESC NULLS LAST, unit_price DESC NULLS LAST,
    quantity DESC NULLS LAST, total_price DESC NULLS LAST) = 1
)
SELECT product_id, CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS num_orders,
  CAST(sum(quantity) AS BIGINT) AS units, round(sum(total_price), 6) AS revenue,
  count(*) FILTER (WHERE total_price IS NULL) AS unpriced_orders
FROM o GROUP BY ALL
