, p AS (SELECT s.*, c.customer_unique_id FROM star s JOIN s_customers c ON s.CustomerId = c.customer_id)
SELECT customer_unique_id, MAX(Date) AS last_purchase,
       CAST(date_diff('day', MAX(Date), (SELECT MAX(Date) FROM p)) AS INTEGER) AS recency_days,
       COUNT(DISTINCT OrderId) AS frequency, CAST(SUM(Price) AS DECIMAL(28,2)) AS monetary, COUNT(*) AS items
FROM p GROUP BY customer_unique_id
