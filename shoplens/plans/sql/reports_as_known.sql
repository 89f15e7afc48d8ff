-- Every day's figures computed anew from the rows received by its end.
WITH days AS (
  SELECT CAST(received_at AS DATE) AS day FROM feed_orders UNION
  SELECT CAST(received_at AS DATE) FROM feed_reviews UNION
  SELECT CAST(received_at AS DATE) FROM feed_shipment_deliveries
), orders AS (
  SELECT day, order_id, order_date FROM days JOIN feed_orders ON CAST(received_at AS DATE) <= day
  QUALIFY row_number() OVER (PARTITION BY day, order_id ORDER BY received_at DESC, customer_id DESC NULLS LAST,
    order_date DESC NULLS LAST, product_id DESC NULLS LAST, unit_price DESC NULLS LAST, quantity DESC NULLS LAST,
    total_price DESC NULLS LAST) = 1
), shipments AS (
  SELECT day, order_id, shipment_date, delivery_date FROM days JOIN feed_shipment_deliveries ON CAST(received_at AS DATE) <= day
  QUALIFY row_number() OVER (PARTITION BY day, shipment_id ORDER BY received_at DESC, order_id DESC NULLS LAST,
    shipment_date DESC NULLS LAST, delivery_date DESC NULLS LAST) = 1
), pairs AS (
  SELECT day,
    count(*) FILTER (WHERE delivery_date IS NULL AND shipment_date - order_date >= 6) AS late,
    count(*) FILTER (WHERE delivery_date IS NULL AND shipment_date IS NULL AND day - 1 - order_date = 15) AS undelivered
  FROM orders JOIN shipments USING (day, order_id) GROUP BY day
), held AS (
  SELECT day, count(*) AS n FROM orders
  WHERE order_date IN (SELECT calendar_dt FROM dim_dates WHERE day_of_the_week_num BETWEEN 1 AND 5 AND NOT working_day
                       AND calendar_dt BETWEEN DATE '2021-01-01' AND DATE '2021-12-31')
  GROUP BY day
), reviewed AS (
  SELECT day, product_id, sum(n) AS n, sum(points) AS points
  FROM days JOIN (SELECT CAST(received_at AS DATE) AS received, product_id, count(*) AS n, sum(review) AS points
                  FROM feed_reviews GROUP BY ALL) ON received <= day
  GROUP BY day, product_id
  QUALIFY row_number() OVER (PARTITION BY day ORDER BY sum(n) DESC, product_id) = 1
)
SELECT day AS ingestion_date, coalesce(late, 0) AS tt_late_shipments, coalesce(undelivered, 0) AS tt_undelivered_items,
  coalesce(held.n, 0) AS tt_holiday_orders, product_id, points AS tt_review_points
FROM days LEFT JOIN pairs USING (day) LEFT JOIN held USING (day) LEFT JOIN reviewed USING (day)
