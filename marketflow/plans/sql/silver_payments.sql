SELECT * FROM s_payments
