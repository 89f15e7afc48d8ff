-- Holiday orders by month for every calendar year of the calendar.
WITH holidays AS (
  SELECT DISTINCT calendar_dt FROM dim_dates
  WHERE day_of_the_week_num BETWEEN 1 AND 5 AND working_day = false
), matched AS (
  SELECT year(order_date) AS yr, month(order_date) AS mo FROM feed_orders
  WHERE order_date IN (SELECT calendar_dt FROM holidays)
), by_year AS (
  SELECT yr,
  CAST(coalesce(sum(CASE WHEN mo = 1 THEN 1 ELSE 0 END), 0) AS BIGINT) AS tt_order_hol_jan,
  CAST(coalesce(sum(CASE WHEN mo = 2 THEN 1 ELSE 0 END), 0) AS BIGINT) AS tt_order_hol_feb,
  CAST(coalesce(sum(CASE WHEN mo = 3 THEN 1 ELSE 0 END), 0) AS BIGINT) AS tt_order_hol_mar,
  CAST(coalesce(sum(CASE WHEN mo = 4 THEN 1 ELSE 0 END), 0) AS BIGINT) AS tt_order_hol_apr,
  CAST(coalesce(sum(CASE WHEN mo = 5 THEN 1 ELSE 0 END), 0) AS BIGINT) AS tt_order_hol_may,
  CAST(coalesce(sum(CASE WHEN mo = 6 THEN 1 ELSE 0 END), 0) AS BIGINT) AS tt_order_hol_jun,
  CAST(coalesce(sum(CASE WHEN mo = 7 THEN 1 ELSE 0 END), 0) AS BIGINT) AS tt_order_hol_jul,
  CAST(coalesce(sum(CASE WHEN mo = 8 THEN 1 ELSE 0 END), 0) AS BIGINT) AS tt_order_hol_aug,
  CAST(coalesce(sum(CASE WHEN mo = 9 THEN 1 ELSE 0 END), 0) AS BIGINT) AS tt_order_hol_sep,
  CAST(coalesce(sum(CASE WHEN mo = 10 THEN 1 ELSE 0 END), 0) AS BIGINT) AS tt_order_hol_oct,
  CAST(coalesce(sum(CASE WHEN mo = 11 THEN 1 ELSE 0 END), 0) AS BIGINT) AS tt_order_hol_nov,
  CAST(coalesce(sum(CASE WHEN mo = 12 THEN 1 ELSE 0 END), 0) AS BIGINT) AS tt_order_hol_dec
  FROM matched GROUP BY yr
), years AS (SELECT DISTINCT year(calendar_dt) AS yr FROM dim_dates)
SELECT CAST(y.yr AS INTEGER) AS year,
  coalesce(b.tt_order_hol_jan, 0) AS tt_order_hol_jan,
  coalesce(b.tt_order_hol_feb, 0) AS tt_order_hol_feb,
  coalesce(b.tt_order_hol_mar, 0) AS tt_order_hol_mar,
  coalesce(b.tt_order_hol_apr, 0) AS tt_order_hol_apr,
  coalesce(b.tt_order_hol_may, 0) AS tt_order_hol_may,
  coalesce(b.tt_order_hol_jun, 0) AS tt_order_hol_jun,
  coalesce(b.tt_order_hol_jul, 0) AS tt_order_hol_jul,
  coalesce(b.tt_order_hol_aug, 0) AS tt_order_hol_aug,
  coalesce(b.tt_order_hol_sep, 0) AS tt_order_hol_sep,
  coalesce(b.tt_order_hol_oct, 0) AS tt_order_hol_oct,
  coalesce(b.tt_order_hol_nov, 0) AS tt_order_hol_nov,
  coalesce(b.tt_order_hol_dec, 0) AS tt_order_hol_dec
FROM years y LEFT JOIN by_year b ON b.yr = y.yr
