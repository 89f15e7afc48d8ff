-- Orders and repeat orders per customer over the current orders.
WITH o AS (
  SELECT * FROM feed_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC NULLS LAST, customer_id DESC NULLS LAST,
    order_date DESC NULLS LAST, product_id DESC NULLS LAST, unit_price DESC NULLS LAST,
    quantity DESC NULLS LAST, total_price DESC NULLS LAST) = 1
)
SELECT customer_id, count(*) AS num_orders, count(*) - 1 AS repeat_orders,
  CAST(round(CAST((count(*) - 1) * 100 AS DECIMAL(30, 8)) / count(*), 2) AS DOUBLE) AS pct_repeat_orders,
  min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM o GROUP BY customer_id
