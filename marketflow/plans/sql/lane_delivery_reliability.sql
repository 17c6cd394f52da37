, lane_orders AS (
    SELECT DISTINCT upper(SellerState) AS SellerState, upper(CustomerState) AS CustomerState, Year, Month, OrderId,
           IsLateDelivery, EstimateAccuracyDays AS early
    FROM star WHERE IsDelivered = 1
)
SELECT SellerState, CustomerState, Year, Month, COUNT(*) AS delivered_orders,
       COUNT(*) FILTER (IsLateDelivery = 1) AS late_orders, COUNT(*) FILTER (IsLateDelivery = 1) / COUNT(*) AS late_share,
       AVG(early) AS avg_days_early, quantile_cont(early, 0.1) AS p10_days_early, quantile_cont(early, 0.9) AS p90_days_early,
       quantile_cont(early, 0.9) - quantile_cont(early, 0.1) AS spread_days
FROM lane_orders GROUP BY ALL
