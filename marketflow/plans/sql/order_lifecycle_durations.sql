SELECT CAST(year(order_purchase_timestamp) AS INTEGER) AS Year, CAST(month(order_purchase_timestamp) AS INTEGER) AS Month,
       COUNT(*) AS orders,
       AVG(epoch(order_approved_at - order_purchase_timestamp) / 3600.0) AS approval_hours,
       AVG(epoch(order_delivered_carrier_date - order_purchase_timestamp) / 86400.0) AS carrier_days,
       AVG(epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400.0) AS delivery_days
FROM s_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1, 2
