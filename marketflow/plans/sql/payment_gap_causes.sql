, per AS (SELECT OrderId, CAST(SUM(Price + FreightValue) AS DECIMAL(28,2)) AS items_total,
                 MAX(TotalPaymentValue) AS paid_total, MAX(MaxInstallments) AS inst
          FROM fact GROUP BY OrderId HAVING MAX(TotalPaymentValue) IS NOT NULL),
types AS (SELECT order_id, COUNT(DISTINCT payment_type) AS n FROM s_payments GROUP BY 1)
SELECT OrderId, items_total, paid_total, CAST(paid_total - items_total AS DECIMAL(29,2)) AS difference,
       CASE WHEN paid_total > items_total AND inst > 1 THEN 'interest'
            WHEN t.n > 1 THEN 'several_types' ELSE 'unexplained' END AS cause
FROM per LEFT JOIN types t ON per.OrderId = t.order_id
WHERE abs(items_total - paid_total) > 0.01
