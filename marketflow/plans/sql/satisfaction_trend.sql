SELECT 'year' AS level, Year, CAST(NULL AS INTEGER) AS Month, AVG(ReviewScore) AS avg_review_score,
       COUNT(ReviewScore) AS reviewed_items FROM star GROUP BY Year
UNION ALL
SELECT 'month', Year, Month, AVG(ReviewScore), COUNT(ReviewScore) FROM star GROUP BY Year, Month
