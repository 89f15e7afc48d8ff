-- Declared-constraint violations of every product's scorecard row, checked as
-- candidate rows of the scorecard table keyed by product_id.
WITH counts AS (
  SELECT product_id, count(*) AS n, sum(review) AS pts,
    count(*) FILTER (WHERE review = 1) AS s1, count(*) FILTER (WHERE review = 2) AS s2,
    count(*) FILTER (WHERE review = 3) AS s3, count(*) FILTER (WHERE review = 4) AS s4,
    count(*) FILTER (WHERE review = 5) AS s5
  FROM feed_reviews GROUP BY product_id
), names AS (
  SELECT product_id, min(product_name) AS product_name FROM dim_products GROUP BY product_id
), per_day AS (
  SELECT product_id, order_date, count(*) AS c FROM feed_orders
  WHERE order_date IS NOT NULL GROUP BY product_id, order_date
), busiest AS (
  SELECT product_id, order_date FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY c DESC, order_date) AS rn
    FROM per_day) WHERE rn = 1
), cal AS (
  SELECT calendar_dt, NOT coalesce(bool_or(working_day = false), false) AS flag
  FROM dim_dates GROUP BY calendar_dt
), ship AS (
  SELECT o.product_id, count(*) AS pairs,
    count(*) FILTER (WHERE s.delivery_date IS NULL AND s.shipment_date IS NOT NULL
                       AND s.shipment_date - o.order_date >= 6) AS late
  FROM feed_shipment_deliveries s JOIN feed_orders o ON o.order_id = s.order_id
  GROUP BY o.product_id
),
cards AS (
SELECT c.product_id, names.product_name, c.n AS num_reviews, b.order_date AS most_ordered_day,
  cal.flag AS is_public_holiday, CAST(c.pts AS BIGINT) AS tt_review_points,
  CASE WHEN c.n > 0 THEN ((c.s1) * 20000 + (c.n)) // (2 * (c.n)) / 100.0 END AS pct_one_star_review,
  CASE WHEN c.n > 0 THEN ((c.s2) * 20000 + (c.n)) // (2 * (c.n)) / 100.0 END AS pct_two_star_review,
  CASE WHEN c.n > 0 THEN ((c.s3) * 20000 + (c.n)) // (2 * (c.n)) / 100.0 END AS pct_three_star_review,
  CASE WHEN c.n > 0 THEN ((c.s4) * 20000 + (c.n)) // (2 * (c.n)) / 100.0 END AS pct_four_star_review,
  CASE WHEN c.n > 0 THEN ((c.s5) * 20000 + (c.n)) // (2 * (c.n)) / 100.0 END AS pct_five_star_review,
  CASE WHEN ship.pairs > 0 THEN ((ship.pairs - ship.late) * 20000 + (ship.pairs)) // (2 * (ship.pairs)) / 100.0 END AS pct_early_shipments,
  CASE WHEN ship.pairs > 0 THEN ((ship.late) * 20000 + (ship.pairs)) // (2 * (ship.pairs)) / 100.0 END AS pct_late_shipments
FROM counts c
LEFT JOIN names ON names.product_id = c.product_id
LEFT JOIN busiest b ON b.product_id = c.product_id
LEFT JOIN cal ON cal.calendar_dt = b.order_date
LEFT JOIN ship ON ship.product_id = c.product_id
)
SELECT 'not_null' AS rule, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS violations FROM cards
UNION ALL
SELECT 'not_null' AS rule, 'product_name' AS column_name, count(*) FILTER (WHERE product_name IS NULL) AS violations FROM cards
UNION ALL
SELECT 'not_null' AS rule, 'num_reviews' AS column_name, count(*) FILTER (WHERE num_reviews IS NULL) AS violations FROM cards
UNION ALL
SELECT 'not_null' AS rule, 'most_ordered_day' AS column_name, count(*) FILTER (WHERE most_ordered_day IS NULL) AS violations FROM cards
UNION ALL
SELECT 'not_null' AS rule, 'is_public_holiday' AS column_name, count(*) FILTER (WHERE is_public_holiday IS NULL) AS violations FROM cards
UNION ALL
SELECT 'not_null' AS rule, 'tt_review_points' AS column_name, count(*) FILTER (WHERE tt_review_points IS NULL) AS violations FROM cards
UNION ALL
SELECT 'not_null' AS rule, 'pct_one_star_review' AS column_name, count(*) FILTER (WHERE pct_one_star_review IS NULL) AS violations FROM cards
UNION ALL
SELECT 'not_null' AS rule, 'pct_two_star_review' AS column_name, count(*) FILTER (WHERE pct_two_star_review IS NULL) AS violations FROM cards
UNION ALL
SELECT 'not_null' AS rule, 'pct_three_star_review' AS column_name, count(*) FILTER (WHERE pct_three_star_review IS NULL) AS violations FROM cards
UNION ALL
SELECT 'not_null' AS rule, 'pct_four_star_review' AS column_name, count(*) FILTER (WHERE pct_four_star_review IS NULL) AS violations FROM cards
UNION ALL
SELECT 'not_null' AS rule, 'pct_five_star_review' AS column_name, count(*) FILTER (WHERE pct_five_star_review IS NULL) AS violations FROM cards
UNION ALL
SELECT 'not_null' AS rule, 'pct_early_shipments' AS column_name, count(*) FILTER (WHERE pct_early_shipments IS NULL) AS violations FROM cards
UNION ALL
SELECT 'not_null' AS rule, 'pct_late_shipments' AS column_name, count(*) FILTER (WHERE pct_late_shipments IS NULL) AS violations FROM cards
UNION ALL
SELECT 'max_length', 'product_name', count(*) FILTER (WHERE length(product_name) > 50) FROM cards
UNION ALL
SELECT 'int_range', 'num_reviews', count(*) FILTER (WHERE num_reviews < -2147483648 OR num_reviews > 2147483647) FROM cards
UNION ALL
SELECT 'int_range', 'tt_review_points', count(*) FILTER (WHERE tt_review_points < -2147483648 OR tt_review_points > 2147483647) FROM cards
UNION ALL
SELECT 'unique_key', 'product_id', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT product_id, count(*) AS n FROM cards WHERE product_id IS NOT NULL GROUP BY product_id)
