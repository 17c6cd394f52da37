, l AS (SELECT order_id, COUNT(*) AS l FROM s_order_items GROUP BY 1),
r AS (SELECT order_id, COUNT(*) AS r FROM s_reviews GROUP BY 1),
b AS (SELECT l.order_id, l, r FROM l JOIN r ON l.order_id = r.order_id)
SELECT COUNT(*) AS matched_orders, COUNT(*) FILTER (WHERE r > 1) AS orders_multi_review,
       COUNT(*) FILTER (WHERE l > 1 AND r > 1) AS orders_multi_both,
       CAST(COALESCE(SUM(r - 1), 0) AS BIGINT) AS plain_extra,
       CAST(COALESCE(SUM((l - 1) * (r - 1)), 0) AS BIGINT) AS multiplicative_extra,
       CAST((SELECT COUNT(*) FROM s_order_items i LEFT JOIN s_reviews v ON i.order_id = v.order_id)
            - (SELECT COUNT(*) FROM s_order_items) AS BIGINT) AS total_extra
FROM b
