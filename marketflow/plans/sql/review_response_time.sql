SELECT review_score, COUNT(*) AS reviews,
       CAST(COUNT(*) FILTER (WHERE CAST(review_answer_timestamp AS DATE) = CAST(review_creation_date AS DATE)) AS DOUBLE) / COUNT(*) AS same_day_share,
       AVG(epoch(review_answer_timestamp - review_creation_date) / 3600.0) AS avg_response_hours
FROM s_reviews WHERE review_creation_date IS NOT NULL AND review_answer_timestamp IS NOT NULL
GROUP BY review_score
