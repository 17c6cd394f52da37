SELECT Year, Month, AVG(DeliveryDays) AS avg_delivery_days,
       CAST(NULLIF(COUNT(*) FILTER (WHERE IsLateDelivery = 1), 0) AS DOUBLE) / NULLIF(COUNT(*) FILTER (WHERE IsDelivered = 1), 0) AS late_rate,
       1 - COALESCE(CAST(NULLIF(COUNT(*) FILTER (WHERE IsLateDelivery = 1), 0) AS DOUBLE) / NULLIF(COUNT(*) FILTER (WHERE IsDelivered = 1), 0), 0) AS on_time_rate,
       CAST(SUM(FreightValue) AS DOUBLE) / NULLIF(CAST(SUM(Price) + SUM(FreightValue) AS DOUBLE), 0) AS freight_ratio,
       COUNT(DeliveryDays) AS delivered_items, COUNT(*) FILTER (WHERE IsDelivered = 1) AS total_delivered,
       AVG(EstimateAccuracyDays) AS avg_estimate_accuracy, COUNT(*) AS items
FROM star GROUP BY Year, Month
