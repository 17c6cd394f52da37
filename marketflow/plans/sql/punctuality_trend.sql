SELECT level, Year, Month, items, late_rate, 1 - COALESCE(late_rate, 0) AS on_time_rate FROM (
    SELECT 'year' AS level, Year, CAST(NULL AS INTEGER) AS Month, COUNT(*) AS items,
           CAST(NULLIF(COUNT(*) FILTER (WHERE IsLateDelivery = 1), 0) AS DOUBLE) / NULLIF(COUNT(*) FILTER (WHERE IsDelivered = 1), 0) AS late_rate
    FROM star GROUP BY Year
    UNION ALL
    SELECT 'month', Year, Month, COUNT(*),
           CAST(NULLIF(COUNT(*) FILTER (WHERE IsLateDelivery = 1), 0) AS DOUBLE) / NULLIF(COUNT(*) FILTER (WHERE IsDelivered = 1), 0)
    FROM star GROUP BY Year, Month
) t
