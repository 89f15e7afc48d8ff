-- Order rows placed on a 2021 public holiday.
SELECT * FROM feed_orders
WHERE order_date IN (
  SELECT calendar_dt FROM dim_dates
  WHERE day_of_the_week_num BETWEEN 1 AND 5 AND working_day = false
    AND calendar_dt BETWEEN DATE '2021-01-01' AND DATE '2021-12-31')
