-- Dimension keys listed more than once.
SELECT 'dim_products' AS table_name, CAST(product_id AS VARCHAR) AS key_value,
  count(*) AS copies, count(DISTINCT (product_id, product_name)) = 1 AS identical
FROM dim_products GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_dates', strftime(calendar_dt, '%Y-%m-%d'), count(*),
  count(DISTINCT (calendar_dt, day_of_the_week_num, working_day)) = 1
FROM dim_dates GROUP BY calendar_dt HAVING count(*) > 1
