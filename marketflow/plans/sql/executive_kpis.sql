SELECT CAST(SUM(Price) AS DECIMAL(28,2)) AS revenue, COUNT(DISTINCT OrderId) AS orders,
       CAST(SUM(Price) AS DOUBLE) / NULLIF(COUNT(DISTINCT OrderId), 0) AS avg_order_value,
       AVG(DeliveryDays) AS avg_delivery_days,
       CAST(NULLIF(COUNT(*) FILTER (WHERE IsLateDelivery = 1), 0) AS DOUBLE) / NULLIF(COUNT(*) FILTER (WHERE IsDelivered = 1), 0) AS late_rate,
       1 - COALESCE(CAST(NULLIF(COUNT(*) FILTER (WHERE IsLateDelivery = 1), 0) AS DOUBLE) / NULLIF(COUNT(*) FILTER (WHERE IsDelivered = 1), 0), 0) AS on_time_rate,
       CAST(SUM(FreightValue) AS DOUBLE) / NULLIF(CAST(SUM(Price) + SUM(FreightValue) AS DOUBLE), 0) AS freight_ratio,
       COUNT(DISTINCT CustomerKey) AS customers, AVG(ReviewScore) AS avg_review_score
FROM fact
