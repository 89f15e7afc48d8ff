-- Per product: reviews, points, star counts and star shares.
WITH c AS (
  SELECT product_id, count(*) AS n, sum(review) AS pts,
    count(*) FILTER (WHERE review = 1) AS s1, count(*) FILTER (WHERE review = 2) AS s2,
    count(*) FILTER (WHERE review = 3) AS s3, count(*) FILTER (WHERE review = 4) AS s4,
    count(*) FILTER (WHERE review = 5) AS s5
  FROM feed_reviews GROUP BY product_id
)
SELECT product_id, n AS num_reviews, CAST(pts AS BIGINT) AS review_points,
  s1 AS stars_1, s2 AS stars_2, s3 AS stars_3, s4 AS stars_4, s5 AS stars_5,
  CASE WHEN n > 0 THEN ((s1) * 20000 + (n)) // (2 * (n)) / 100.0 END AS pct_one_star_review,
  CASE WHEN n > 0 THEN ((s2) * 20000 + (n)) // (2 * (n)) / 100.0 END AS pct_two_star_review,
  CASE WHEN n > 0 THEN ((s3) * 20000 + (n)) // (2 * (n)) / 100.0 END AS pct_three_star_review,
  CASE WHEN n > 0 THEN ((s4) * 20000 + (n)) // (2 * (n)) / 100.0 END AS pct_four_star_review,
  CASE WHEN n > 0 THEN ((s5) * 20000 + (n)) // (2 * (n)) / 100.0 END AS pct_five_star_review
FROM c
