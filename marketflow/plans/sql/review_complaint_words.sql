, rated AS (
    SELECT review_id, order_id, review_score <= 2 AS low,
           list_distinct(regexp_extract_all(lower(translate(review_comment,
                'áàâãäéèêëíìîïóòôõöúùûüçñÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ',
                'aaaaaeeeeiiiiooooouuuucnAAAAAEEEEIIIIOOOOOUUUUCN')), '\pL+')) AS words
    FROM s_reviews WHERE review_comment IS NOT NULL AND review_score IN (1, 2, 4, 5)
), sizes AS (
    SELECT COUNT(*) FILTER (low) AS l, COUNT(*) FILTER (NOT low) AS h FROM rated
), counts AS (
    SELECT word, COUNT(*) FILTER (low) AS low_reviews, COUNT(*) FILTER (NOT low) AS high_reviews
    FROM (SELECT low, unnest(words) AS word FROM rated) GROUP BY word
)
SELECT word, low_reviews, high_reviews, ln((low_reviews + 0.5::DOUBLE) / (l - low_reviews + 0.5::DOUBLE))
       - ln((high_reviews + 0.5::DOUBLE) / (h - high_reviews + 0.5::DOUBLE)) AS log_odds
FROM counts, sizes
