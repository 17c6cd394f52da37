SELECT ProductCategory, revenue, revenue_rank, late_rate FROM (
    SELECT ProductCategory, CAST(SUM(Price) AS DECIMAL(28,2)) AS revenue,
           CAST(RANK() OVER (ORDER BY SUM(Price) DESC) AS INTEGER) AS revenue_rank,
           CAST(NULLIF(COUNT(*) FILTER (WHERE IsLateDelivery = 1), 0) AS DOUBLE) / NULLIF(COUNT(*) FILTER (WHERE IsDelivered = 1), 0) AS late_rate
    FROM star GROUP BY ProductCategory
) c WHERE revenue_rank <= 10
