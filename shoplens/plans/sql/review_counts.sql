-- Reviews per product and listed name (NULL name when unlisted).
SELECT r.product_id, p.product_name, count(*) AS num_reviews
FROM feed_reviews r LEFT JOIN dim_products p ON p.product_id = r.product_id
GROUP BY r.product_id, p.product_name
