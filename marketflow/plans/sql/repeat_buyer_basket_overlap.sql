, pr AS (
    SELECT c.customer_unique_id, s.OrderId, s.ProductCategory
    FROM star s JOIN s_customers c ON s.CustomerId = c.customer_id
),
po AS (
    SELECT DISTINCT pr.customer_unique_id, pr.OrderId, o.order_purchase_timestamp AS ts
    FROM pr JOIN s_orders o ON pr.OrderId = o.order_id
),
firsts AS (
    SELECT customer_unique_id, arg_min(OrderId, (ts, OrderId)) AS first_order
    FROM po GROUP BY 1 HAVING COUNT(*) >= 2
),
cats AS (
    SELECT DISTINCT pr.customer_unique_id, pr.OrderId, pr.ProductCategory, pr.OrderId = f.first_order AS is_first
    FROM pr JOIN firsts f USING (customer_unique_id)
    WHERE pr.ProductCategory <> 'unknown'
),
flags AS (
    SELECT DISTINCT a.customer_unique_id, a.ProductCategory,
           CASE WHEN EXISTS (SELECT 1 FROM cats b WHERE NOT b.is_first
                             AND b.customer_unique_id = a.customer_unique_id
                             AND b.ProductCategory = a.ProductCategory) THEN 1 ELSE 0 END AS again
    FROM cats a WHERE a.is_first
),
person AS (SELECT customer_unique_id, MAX(again) AS again FROM flags GROUP BY 1)
SELECT ProductCategory, COUNT(*) AS repeat_persons, CAST(SUM(again) AS BIGINT) AS repeaters,
       CAST(SUM(again) AS DOUBLE) / COUNT(*) AS share
FROM flags GROUP BY 1
UNION ALL
SELECT NULL, COUNT(*), CAST(SUM(again) AS BIGINT), CAST(SUM(again) AS DOUBLE) / COUNT(*)
FROM person HAVING COUNT(*) > 0
