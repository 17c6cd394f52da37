, city_rev AS (
    SELECT Year, lower(SellerCity) AS city, SUM(Price) AS revenue FROM star GROUP BY ALL
    UNION ALL
    SELECT NULL, lower(SellerCity), SUM(Price) FROM star GROUP BY ALL
), tops AS (
    SELECT *, RANK() OVER (PARTITION BY Year ORDER BY revenue DESC) AS r FROM city_rev
)
SELECT CAST(Year AS INTEGER) AS Year,
       CASE WHEN COUNT(*) = 1 THEN upper(substr(MIN(city), 1, 1)) || lower(substr(MIN(city), 2)) ELSE '' END AS top_city,
       CAST(SUM(revenue) AS DECIMAL(28,2)) AS top_city_revenue
FROM tops WHERE r = 1 GROUP BY Year
