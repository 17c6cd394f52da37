SELECT 'orders' AS table_name, COUNT(*) AS rows FROM s_orders
UNION ALL SELECT 'order_items', COUNT(*) FROM s_order_items
UNION ALL SELECT 'payments', COUNT(*) FROM s_payments
UNION ALL SELECT 'reviews', COUNT(*) FROM s_reviews
UNION ALL SELECT 'customers', COUNT(*) FROM s_customers
UNION ALL SELECT 'sellers', COUNT(*) FROM s_sellers
UNION ALL SELECT 'products', COUNT(*) FROM s_products
UNION ALL SELECT 'product_category_translation', COUNT(*) FROM s_translation
UNION ALL SELECT 'geolocation', COUNT(*) FROM s_geolocation
