-- Busiest order date of the most-reviewed product, with the working-day flag.
WITH c AS (SELECT product_id, count(*) AS n FROM feed_reviews GROUP BY product_id),
top AS (SELECT product_id FROM c ORDER BY n DESC, product_id LIMIT 1),
busiest AS (
  SELECT product_id, order_date, count(*) AS order_rows FROM feed_orders
  WHERE product_id = (SELECT product_id FROM top) AND order_date IS NOT NULL
  GROUP BY product_id, order_date ORDER BY order_rows DESC, order_date LIMIT 1),
cal AS (SELECT calendar_dt, NOT coalesce(bool_or(working_day = false), false) AS flag
        FROM dim_dates GROUP BY calendar_dt)
SELECT b.product_id, b.order_date AS most_ordered_day, b.order_rows, cal.flag AS is_public_holiday
FROM busiest b JOIN cal ON cal.calendar_dt = b.order_date
