SELECT 2018 AS year, 'SP' AS state, CAST(SUM(Price) AS DECIMAL(28,2)) AS revenue,
       NULLIF(COUNT(DISTINCT OrderId), 0) AS orders,
       CAST(SUM(Price) AS DOUBLE) / NULLIF(COUNT(DISTINCT OrderId), 0) AS avg_order_value,
       NULLIF(COUNT(*), 0) AS items,
       CAST(NULLIF(COUNT(*) FILTER (WHERE IsLateDelivery = 1), 0) AS DOUBLE) / NULLIF(COUNT(*) FILTER (WHERE IsDelivered = 1), 0) AS late_rate,
       1 - COALESCE(CAST(NULLIF(COUNT(*) FILTER (WHERE IsLateDelivery = 1), 0) AS DOUBLE) / NULLIF(COUNT(*) FILTER (WHERE IsDelivered = 1), 0), 0) AS on_time_rate,
       AVG(ReviewScore) AS avg_review_score
FROM star WHERE Year = 2018 AND upper(CustomerState) = 'SP'
