, dist AS (
    SELECT *, 2 * 6371.0 * asin(sqrt(least(1.0,
        pow(sin(radians(CustomerLatitude - SellerLatitude) / 2), 2)
        + cos(radians(SellerLatitude)) * cos(radians(CustomerLatitude))
          * pow(sin(radians(CustomerLongitude - SellerLongitude) / 2), 2)))) AS km
    FROM star
    WHERE SellerLatitude IS NOT NULL AND SellerLongitude IS NOT NULL
      AND CustomerLatitude IS NOT NULL AND CustomerLongitude IS NOT NULL
)
SELECT CASE WHEN km >= 2000 THEN '2000+' WHEN km >= 1000 THEN '1000-2000' WHEN km >= 500 THEN '500-1000'
            WHEN km >= 100 THEN '100-500' ELSE '0-100' END AS band,
       COUNT(*) AS items, AVG(CAST(FreightValue AS DOUBLE)) AS avg_freight, AVG(DeliveryDays) AS avg_delivery_days,
       CAST(NULLIF(COUNT(*) FILTER (WHERE IsLateDelivery = 1), 0) AS DOUBLE) / NULLIF(COUNT(*) FILTER (WHERE IsDelivered = 1), 0) AS late_rate
FROM dist GROUP BY 1
