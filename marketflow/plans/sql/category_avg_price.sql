SELECT ProductCategory, CAST(SUM(Price) AS DOUBLE) / COUNT(Price) AS avg_price, COUNT(*) AS items
FROM star GROUP BY ProductCategory
