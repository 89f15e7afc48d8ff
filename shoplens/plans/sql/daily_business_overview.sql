-- Each calendar day looked up in the current orders and shipments.
WITH orders AS (
  SELECT * FROM feed_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC, customer_id DESC NULLS LAST,
    order_date DESC NULLS LAST, product_id DESC NULLS LAST, unit_price DESC NULLS LAST, quantity DESC NULLS LAST,
    total_price DESC NULLS LAST) = 1
), shipments AS (
  SELECT * FROM feed_shipment_deliveries
  QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY received_at DESC, order_id DESC NULLS LAST,
    shipment_date DESC NULLS LAST, delivery_date DESC NULLS LAST) = 1
), landed AS (
  SELECT max(received_at) AS last_landed FROM (SELECT received_at FROM feed_orders UNION ALL SELECT received_at FROM feed_reviews
                                      UNION ALL SELECT received_at FROM feed_shipment_deliveries)
), days AS (
  SELECT calendar_dt, bool_or(coalesce(day_of_the_week_num BETWEEN 1 AND 5 AND NOT working_day, false)) AS is_public_holiday
  FROM dim_dates WHERE calendar_dt <= (SELECT CAST(last_landed AS DATE) FROM landed) GROUP BY calendar_dt
), sales AS (
  SELECT order_date AS calendar_dt, count(*) AS num_orders, sum(total_price) AS revenue FROM orders GROUP BY order_date
), active AS (
  SELECT calendar_dt, count(DISTINCT customer_id) AS n
  FROM days JOIN orders ON order_date BETWEEN calendar_dt - 27 AND calendar_dt GROUP BY calendar_dt
), parcels AS (
  SELECT calendar_dt, count(*) FILTER (WHERE shipment_date = calendar_dt) AS shipped,
    count(*) FILTER (WHERE delivery_date = calendar_dt) AS delivered,
    count(*) FILTER (WHERE shipment_date <= calendar_dt AND (delivery_date > calendar_dt OR delivery_date IS NULL)) AS under_way
  FROM days CROSS JOIN shipments GROUP BY calendar_dt
), scores AS (
  SELECT CAST(received_at AS DATE) AS calendar_dt, count(*) AS n, avg(review) AS mean FROM feed_reviews GROUP BY ALL
)
SELECT calendar_dt, is_public_holiday, coalesce(num_orders, 0) AS num_orders, coalesce(revenue, 0) AS revenue,
  coalesce(active.n, 0) AS active_customers, coalesce(shipped, 0) AS shipped, coalesce(delivered, 0) AS delivered,
  coalesce(under_way, 0) AS under_way, coalesce(scores.n, 0) AS num_reviews, mean AS avg_review
FROM days LEFT JOIN sales USING (calendar_dt) LEFT JOIN active USING (calendar_dt) LEFT JOIN parcels USING (calendar_dt)
  LEFT JOIN scores USING (calendar_dt)
