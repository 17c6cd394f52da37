, per AS (SELECT CAST(year(o.order_purchase_timestamp) AS INTEGER) AS Year, CAST(month(o.order_purchase_timestamp) AS INTEGER) AS Month,
                 p.payment_type, COUNT(*) AS payments, CAST(SUM(p.payment_value) AS DECIMAL(28,2)) AS value
          FROM s_payments p JOIN s_orders o ON p.order_id = o.order_id
          WHERE o.order_purchase_timestamp IS NOT NULL GROUP BY 1, 2, 3)
SELECT Year, Month, payment_type, payments, value,
       CAST(value AS DOUBLE) / NULLIF(CAST(SUM(value) OVER (PARTITION BY Year, Month) AS DOUBLE), 0) AS value_share
FROM per
