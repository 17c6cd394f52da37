, s0 AS (SELECT * FROM s_order_items),
s1 AS (SELECT s0.*, o.customer_id, o.order_purchase_timestamp FROM s0 JOIN s_orders o ON s0.order_id = o.order_id),
s2 AS (SELECT s1.* FROM s1 JOIN dim_customer c ON s1.customer_id = c.CustomerId),
s3 AS (SELECT s2.* FROM s2 JOIN dim_seller s ON s2.seller_id = s.SellerId),
s4 AS (SELECT s3.* FROM s3 JOIN dim_product p ON s3.product_id = p.ProductId),
s5 AS (SELECT s4.* FROM s4 JOIN dim_date d ON CAST(s4.order_purchase_timestamp AS DATE) = d.Date),
s6 AS (SELECT s5.* FROM s5 LEFT JOIN latest_review r ON s5.order_id = r.order_id),
s7 AS (SELECT s6.* FROM s6 LEFT JOIN payment_summary p ON s6.order_id = p.order_id),
s8 AS (SELECT s7.* FROM s7 LEFT JOIN s_reviews r ON s7.order_id = r.order_id),
c AS (
    SELECT 0 AS step, 'start' AS join_name, (SELECT COUNT(*) FROM s0) AS rows
    UNION ALL SELECT 1, 'orders', (SELECT COUNT(*) FROM s1)
    UNION ALL SELECT 2, 'customer', (SELECT COUNT(*) FROM s2)
    UNION ALL SELECT 3, 'seller', (SELECT COUNT(*) FROM s3)
    UNION ALL SELECT 4, 'product', (SELECT COUNT(*) FROM s4)
    UNION ALL SELECT 5, 'date', (SELECT COUNT(*) FROM s5)
    UNION ALL SELECT 6, 'latest_review', (SELECT COUNT(*) FROM s6)
    UNION ALL SELECT 7, 'payments', (SELECT COUNT(*) FROM s7)
    UNION ALL SELECT 8, 'all_reviews', (SELECT COUNT(*) FROM s8)
)
SELECT step, join_name, rows, rows - COALESCE(LAG(rows) OVER (ORDER BY step), rows) AS delta FROM c
