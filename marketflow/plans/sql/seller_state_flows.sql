SELECT upper(SellerState) AS SellerState, upper(CustomerState) AS CustomerState, COUNT(*) AS items,
       CAST(SUM(Price) AS DECIMAL(28,2)) AS revenue, CAST(SUM(FreightValue) AS DECIMAL(28,2)) AS freight,
       AVG(DeliveryDays) AS avg_delivery_days,
       CAST(NULLIF(COUNT(*) FILTER (WHERE IsLateDelivery = 1), 0) AS DOUBLE) / NULLIF(COUNT(*) FILTER (WHERE IsDelivered = 1), 0) AS late_rate
FROM star GROUP BY 1, 2
