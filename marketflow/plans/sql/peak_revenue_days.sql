SELECT Date, revenue, orders, revenue_rank FROM (
    SELECT Date, CAST(SUM(Price) AS DECIMAL(28,2)) AS revenue, COUNT(DISTINCT OrderId) AS orders,
           CAST(RANK() OVER (ORDER BY SUM(Price) DESC) AS INTEGER) AS revenue_rank
    FROM star GROUP BY Date
) d WHERE revenue_rank <= 10
