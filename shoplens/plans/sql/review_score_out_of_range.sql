-- Review scores outside 1 to 5, per product and score.
SELECT product_id, review, count(*) AS bad_reviews FROM feed_reviews
WHERE review < 1 OR review > 5 GROUP BY product_id, review
