, o AS (SELECT CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_estimated_delivery_date AS DATE)) AS INTEGER) AS lead_days, *
        FROM s_orders WHERE order_purchase_timestamp IS NOT NULL AND order_estimated_delivery_date IS NOT NULL)
SELECT lead_days, COUNT(*) AS orders, COUNT(order_delivered_customer_date) AS delivered,
       COUNT(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date) AS late,
       CAST(COUNT(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date) AS DOUBLE)
         / NULLIF(COUNT(order_delivered_customer_date), 0) AS late_share,
       AVG(date_diff('day', CAST(order_delivered_customer_date AS DATE), CAST(order_estimated_delivery_date AS DATE))) AS avg_days_early
FROM o GROUP BY lead_days
