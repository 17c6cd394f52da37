, sold AS (
    SELECT Year, upper(CustomerState) AS CustomerState, ProductCategory, lower(SellerCity) AS city, OrderId, Price FROM star
), totals AS (
    SELECT Year, CustomerState, ProductCategory, GROUPING(Year, CustomerState, ProductCategory) AS level,
           SUM(Price) AS revenue, COUNT(DISTINCT OrderId) AS orders, COUNT(*) AS items
    FROM sold GROUP BY CUBE (Year, CustomerState, ProductCategory)
), cities AS (
    SELECT Year, CustomerState, ProductCategory, city, GROUPING(Year, CustomerState, ProductCategory) AS level,
           SUM(Price) AS revenue
    FROM sold GROUP BY city, CUBE (Year, CustomerState, ProductCategory)
), ranked AS (
    SELECT *, RANK() OVER (PARTITION BY level, Year, CustomerState, ProductCategory ORDER BY revenue DESC NULLS LAST) AS r
    FROM cities
), tops AS (
    SELECT level, Year, CustomerState, ProductCategory, COUNT(*) AS n, MIN(city) AS city, SUM(revenue) AS revenue
    FROM ranked WHERE r = 1 GROUP BY ALL
)
SELECT t.Year, t.CustomerState, t.ProductCategory, CAST(t.revenue AS DECIMAL(28,2)) AS revenue, t.orders,
       CAST(t.revenue AS DOUBLE) / t.orders AS avg_order_value, t.items, CAST(t.revenue AS DOUBLE) / t.items AS avg_item_price,
       CASE WHEN n = 1 THEN upper(substr(city, 1, 1)) || substr(city, 2) ELSE '' END AS top_seller_city,
       CAST(p.revenue AS DECIMAL(28,2)) AS top_seller_city_revenue
FROM totals t JOIN tops p ON t.level = p.level AND t.Year IS NOT DISTINCT FROM p.Year
  AND t.CustomerState IS NOT DISTINCT FROM p.CustomerState AND t.ProductCategory IS NOT DISTINCT FROM p.ProductCategory
