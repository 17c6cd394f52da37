SELECT Date, revenue,
       CAST(SUM(revenue) OVER (PARTITION BY year(Date) ORDER BY Date ROWS UNBOUNDED PRECEDING) AS DECIMAL(28,2)) AS ytd_revenue
FROM (SELECT Date, CAST(SUM(Price) AS DECIMAL(28,2)) AS revenue FROM star GROUP BY Date) d
