SELECT i.seller_id, COUNT(*) AS handed_items,
       COUNT(*) FILTER (WHERE o.order_delivered_carrier_date > i.shipping_limit_date) AS late_handovers,
       CAST(COUNT(*) FILTER (WHERE o.order_delivered_carrier_date > i.shipping_limit_date) AS DOUBLE) / COUNT(*) AS late_share
FROM s_order_items i JOIN s_orders o ON i.order_id = o.order_id
WHERE o.order_delivered_carrier_date IS NOT NULL GROUP BY 1
