SELECT OrderId, ProductKey, SellerKey, COUNT(*) AS Quantity, CAST(SUM(Price) AS DECIMAL(28,2)) AS Price,
       CAST(SUM(FreightValue) AS DECIMAL(28,2)) AS FreightValue
FROM fact GROUP BY ALL
