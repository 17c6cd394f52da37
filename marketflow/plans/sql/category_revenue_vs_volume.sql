SELECT ProductCategory, revenue, items,
       CAST(RANK() OVER (ORDER BY revenue DESC) AS INTEGER) AS revenue_rank,
       CAST(RANK() OVER (ORDER BY items DESC) AS INTEGER) AS items_rank
FROM (SELECT ProductCategory, CAST(SUM(Price) AS DECIMAL(28,2)) AS revenue, COUNT(*) AS items
      FROM star GROUP BY ProductCategory) c
