SELECT DeliveryDays, AVG(ReviewScore) AS avg_review_score, COUNT(ReviewScore) AS reviewed_delivered_items,
       COUNT(*) AS items
FROM fact WHERE DeliveryDays IS NOT NULL GROUP BY DeliveryDays
