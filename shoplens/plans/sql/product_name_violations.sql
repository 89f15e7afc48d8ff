-- Product rows whose name is missing or longer than 50 characters.
SELECT product_id, product_name, CAST(length(product_name) AS INTEGER) AS name_length,
  CASE WHEN product_name IS NULL THEN 'null_name' ELSE 'too_long' END AS rule
FROM dim_products
WHERE product_name IS NULL OR length(product_name) > 50
