SELECT Year, COUNT(DISTINCT CustomerKey) AS customers, AVG(ReviewScore) AS avg_review_score,
       COUNT(ReviewScore) AS reviewed_items,
       COUNT(*) FILTER (WHERE ReviewScore IS NOT NULL AND DeliveryDays IS NOT NULL) AS reviewed_delivered_items,
       COUNT(*) AS items
FROM star GROUP BY Year
