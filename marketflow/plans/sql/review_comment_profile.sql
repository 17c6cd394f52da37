, r AS (SELECT review_score,
               review_comment IS NOT NULL AND length(regexp_replace(review_comment, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) > 0 AS hc,
               review_comment_title IS NOT NULL AND length(regexp_replace(review_comment_title, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) > 0 AS ht,
               length(review_comment) AS n
        FROM s_reviews)
SELECT review_score, COUNT(*) AS reviews, COUNT(*) FILTER (WHERE hc) AS with_comment,
       COUNT(*) FILTER (WHERE ht) AS with_title, AVG(n) FILTER (WHERE hc) AS avg_comment_chars,
       CAST(MAX(n) FILTER (WHERE hc) AS INTEGER) AS max_comment_chars
FROM r GROUP BY 1
