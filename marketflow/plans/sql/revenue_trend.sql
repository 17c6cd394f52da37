SELECT 'year' AS level, Year, CAST(NULL AS INTEGER) AS Month, CAST(NULL AS DATE) AS Date,
       CAST(SUM(Price) AS DECIMAL(28,2)) AS revenue, COUNT(DISTINCT OrderId) AS orders
FROM star GROUP BY Year
UNION ALL
SELECT 'month', Year, Month, NULL, CAST(SUM(Price) AS DECIMAL(28,2)), COUNT(DISTINCT OrderId)
FROM star GROUP BY Year, Month
UNION ALL
SELECT 'day', Year, Month, Date, CAST(SUM(Price) AS DECIMAL(28,2)), COUNT(DISTINCT OrderId)
FROM star GROUP BY Year, Month, Date
