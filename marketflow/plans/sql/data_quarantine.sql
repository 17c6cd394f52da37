, texts AS (
    SELECT 'shop_orders' AS source_table, order_id, column_name, value
    FROM (SELECT order_id, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                 order_delivered_customer_date, order_estimated_delivery_date FROM shop_orders)
    UNPIVOT (value FOR column_name IN (order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                                       order_delivered_customer_date, order_estimated_delivery_date))
    UNION ALL
    SELECT 'order_reviews', order_id, column_name, value
    FROM (SELECT order_id, review_creation_date, review_answer_timestamp FROM order_reviews)
    UNPIVOT (value FOR column_name IN (review_creation_date, review_answer_timestamp))
)
SELECT source_table, order_id, column_name, value, 'unreadable time' AS reason, COUNT(*) AS raw_rows
FROM texts
WHERE NOT regexp_full_match(value, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') OR TRY_CAST(replace(value, 'T', ' ') AS TIMESTAMP) IS NULL
GROUP BY ALL
UNION ALL
SELECT 'order_items', r.order_id, 'order_item_id', CAST(r.order_item_id AS VARCHAR), 'no fact row', COUNT(*)
FROM order_items r
WHERE NOT EXISTS (SELECT 1 FROM fact f WHERE f.OrderId = r.order_id AND f.OrderItemID = CAST(r.order_item_id AS VARCHAR))
GROUP BY ALL
