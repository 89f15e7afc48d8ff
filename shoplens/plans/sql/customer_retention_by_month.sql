-- Customers by the month of their first order and the months in which they ordered.
WITH orders AS (
  SELECT * FROM feed_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC, customer_id DESC NULLS LAST,
    order_date DESC NULLS LAST, product_id DESC NULLS LAST, unit_price DESC NULLS LAST, quantity DESC NULLS LAST,
    total_price DESC NULLS LAST) = 1
), months AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM orders
  WHERE order_date IN (SELECT calendar_dt FROM dim_dates)
), cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM months GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INTEGER) AS months_since,
  count(*) AS active_customers, cohort_size, (count(*) * 20000 + cohort_size) // (2 * cohort_size) / 100.0 AS pct_active
FROM months JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_size
