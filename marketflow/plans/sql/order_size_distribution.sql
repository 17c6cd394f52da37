SELECT items_per_order, COUNT(*) AS orders, CAST(SUM(revenue) AS DECIMAL(28,2)) AS revenue,
       CAST(SUM(freight) AS DECIMAL(28,2)) AS freight, COUNT(*) FILTER (WHERE repeat) AS repeat_product_orders
FROM (SELECT OrderId, COUNT(*) AS items_per_order, SUM(Price) AS revenue, SUM(FreightValue) AS freight,
             COUNT(DISTINCT ProductKey) < COUNT(*) AS repeat FROM fact GROUP BY OrderId) o
GROUP BY items_per_order
