-- Order rows per product and order date.
SELECT product_id, order_date, count(*) AS order_rows FROM feed_orders
WHERE order_date IS NOT NULL GROUP BY product_id, order_date
