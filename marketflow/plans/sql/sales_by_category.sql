SELECT ProductCategory, CAST(SUM(Price) AS DECIMAL(28,2)) AS revenue, COUNT(DISTINCT OrderId) AS orders,
       CAST(SUM(Price) AS DOUBLE) / COUNT(DISTINCT OrderId) AS avg_order_value, COUNT(*) AS items
FROM star GROUP BY ProductCategory
