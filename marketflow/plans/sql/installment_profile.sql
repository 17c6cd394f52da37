SELECT payment_installments, COUNT(*) AS payments, CAST(SUM(payment_value) AS DECIMAL(28,2)) AS value,
       CAST(SUM(payment_value) AS DOUBLE) / COUNT(*) AS avg_value,
       CAST(COUNT(*) AS DOUBLE) / (SELECT COUNT(*) FROM s_payments WHERE payment_type = 'credit_card') AS share
FROM s_payments WHERE payment_type = 'credit_card' GROUP BY 1
