SELECT review_score, COUNT(*) AS rows_in, COUNT(*) AS rows_out, 1 AS same FROM order_reviews GROUP BY 1
