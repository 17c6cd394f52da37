, ends AS (
    SELECT Date AS day, Date + INTERVAL 1 DAY AS m FROM dim_date
), orders_open AS (
    SELECT * FROM s_orders WHERE order_purchase_timestamp IS NOT NULL
      AND order_status IS DISTINCT FROM 'canceled' AND order_status IS DISTINCT FROM 'unavailable'
      AND NOT (order_status IS NOT DISTINCT FROM 'delivered' AND order_delivered_customer_date IS NULL)
)
SELECT day, COUNT(order_id) AS open_orders,
       COUNT(order_id) FILTER (NOT COALESCE(order_delivered_carrier_date < m, FALSE)
                               AND NOT COALESCE(order_approved_at < m, FALSE)) AS to_approve,
       COUNT(order_id) FILTER (NOT COALESCE(order_delivered_carrier_date < m, FALSE) AND order_approved_at < m) AS to_ship,
       COUNT(order_id) FILTER (order_delivered_carrier_date < m) AS in_transit,
       COUNT(order_id) FILTER (order_estimated_delivery_date < m) AS overdue
FROM ends LEFT JOIN orders_open
  ON order_purchase_timestamp < m AND (order_delivered_customer_date IS NULL OR order_delivered_customer_date >= m)
GROUP BY day
