-- The product with the most reviews, lowest id on ties, with its smallest name.
WITH c AS (SELECT product_id, count(*) AS n FROM feed_reviews GROUP BY product_id),
top AS (SELECT * FROM c ORDER BY n DESC, product_id LIMIT 1)
SELECT top.product_id, (SELECT min(product_name) FROM dim_products p
                        WHERE p.product_id = top.product_id) AS product_name,
       top.n AS num_reviews
FROM top
