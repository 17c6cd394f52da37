SELECT upper(CustomerState) AS CustomerState, AVG(DeliveryDays) AS avg_delivery_days,
       COUNT(DeliveryDays) AS delivered_items, COUNT(*) AS items
FROM star GROUP BY 1
