, o AS (SELECT c.customer_unique_id, s.order_purchase_timestamp AS ts FROM s_orders s
        JOIN s_customers c ON s.customer_id = c.customer_id
        WHERE s.order_purchase_timestamp IS NOT NULL AND c.customer_unique_id IS NOT NULL),
g AS (SELECT *, CASE WHEN LAG(ts) OVER (PARTITION BY customer_unique_id ORDER BY ts) IS NULL
                       OR date_diff('second', LAG(ts) OVER (PARTITION BY customer_unique_id ORDER BY ts), ts) > 86400
                     THEN 1 ELSE 0 END AS new FROM o),
s AS (SELECT *, SUM(new) OVER (PARTITION BY customer_unique_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT customer_unique_id, MIN(ts) AS session_start, MAX(ts) AS session_end, COUNT(*) AS orders
FROM s GROUP BY customer_unique_id, sid HAVING COUNT(*) >= 2
