SELECT upper(CustomerState) AS CustomerState, AVG(ReviewScore) AS avg_review_score,
       AVG(DeliveryDays) AS avg_delivery_days, COUNT(*) AS items
FROM star GROUP BY 1
