SELECT SellerId, SellerState, items, orders, revenue, freight_ratio, late_rate, avg_delivery_days, avg_review_score,
       CAST(RANK() OVER (PARTITION BY upper(SellerState) ORDER BY revenue DESC) AS INTEGER) AS state_rank
FROM (
    SELECT SellerId, SellerState, COUNT(*) AS items, COUNT(DISTINCT OrderId) AS orders,
           CAST(SUM(Price) AS DECIMAL(28,2)) AS revenue,
           CAST(SUM(FreightValue) AS DOUBLE) / NULLIF(CAST(SUM(Price) + SUM(FreightValue) AS DOUBLE), 0) AS freight_ratio,
           CAST(NULLIF(COUNT(*) FILTER (WHERE IsLateDelivery = 1), 0) AS DOUBLE) / NULLIF(COUNT(*) FILTER (WHERE IsDelivered = 1), 0) AS late_rate,
           AVG(DeliveryDays) AS avg_delivery_days, AVG(ReviewScore) AS avg_review_score
    FROM star GROUP BY SellerId, SellerState
) s
