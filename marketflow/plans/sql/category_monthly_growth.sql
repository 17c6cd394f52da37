, m AS (SELECT ProductCategory, Year, Month, CAST(SUM(Price) AS DECIMAL(28,2)) AS revenue,
               Year * 12 + Month AS mi FROM star GROUP BY ProductCategory, Year, Month)
SELECT a.ProductCategory, a.Year, a.Month, a.revenue, b.revenue AS prev_revenue,
       CAST(a.revenue AS DOUBLE) / NULLIF(CAST(b.revenue AS DOUBLE), 0) - 1 AS growth
FROM m a LEFT JOIN m b ON a.ProductCategory = b.ProductCategory AND b.mi = a.mi - 1
