-- Orders placed on public holidays in 2021, by month of the order date; one row.
WITH holidays AS (
  SELECT DISTINCT calendar_dt FROM dim_dates
  WHERE day_of_the_week_num BETWEEN 1 AND 5 AND working_day = false
    AND calendar_dt BETWEEN DATE '2021-01-01' AND DATE '2021-12-31'
), matched AS (
  SELECT month(order_date) AS mo FROM feed_orders
  WHERE order_date IN (SELECT calendar_dt FROM holidays)
)
SELECT CURRENT_DATE AS ingestion_date,
  CAST(coalesce(sum(CASE WHEN mo = 1 THEN 1 ELSE 0 END), 0) AS INTEGER) AS tt_order_hol_jan,
  CAST(coalesce(sum(CASE WHEN mo = 2 THEN 1 ELSE 0 END), 0) AS INTEGER) AS tt_order_hol_feb,
  CAST(coalesce(sum(CASE WHEN mo = 3 THEN 1 ELSE 0 END), 0) AS INTEGER) AS tt_order_hol_mar,
  CAST(coalesce(sum(CASE WHEN mo = 4 THEN 1 ELSE 0 END), 0) AS INTEGER) AS tt_order_hol_apr,
  CAST(coalesce(sum(CASE WHEN mo = 5 THEN 1 ELSE 0 END), 0) AS INTEGER) AS tt_order_hol_may,
  CAST(coalesce(sum(CASE WHEN mo = 6 THEN 1 ELSE 0 END), 0) AS INTEGER) AS tt_order_hol_jun,
  CAST(coalesce(sum(CASE WHEN mo = 7 THEN 1 ELSE 0 END), 0) AS INTEGER) AS tt_order_hol_jul,
  CAST(coalesce(sum(CASE WHEN mo = 8 THEN 1 ELSE 0 END), 0) AS INTEGER) AS tt_order_hol_aug,
  CAST(coalesce(sum(CASE WHEN mo = 9 THEN 1 ELSE 0 END), 0) AS INTEGER) AS tt_order_hol_sep,
  CAST(coalesce(sum(CASE WHEN mo = 10 THEN 1 ELSE 0 END), 0) AS INTEGER) AS tt_order_hol_oct,
  CAST(coalesce(sum(CASE WHEN mo = 11 THEN 1 ELSE 0 END), 0) AS INTEGER) AS tt_order_hol_nov,
  CAST(coalesce(sum(CASE WHEN mo = 12 THEN 1 ELSE 0 END), 0) AS INTEGER) AS tt_order_hol_dec
FROM matched
