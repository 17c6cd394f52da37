, p AS (SELECT DISTINCT c.customer_unique_id, date_trunc('month', s.Date)::DATE AS month
        FROM star s JOIN s_customers c ON s.CustomerId = c.customer_id),
f AS (SELECT customer_unique_id, MIN(month) AS cohort FROM p GROUP BY 1),
sz AS (SELECT cohort, COUNT(*) AS cohort_size FROM f GROUP BY 1),
a AS (SELECT f.cohort, CAST(date_diff('month', f.cohort, p.month) AS INTEGER) AS months_since, COUNT(*) AS active
      FROM p JOIN f USING (customer_unique_id) GROUP BY 1, 2)
SELECT a.cohort, a.months_since, a.active, sz.cohort_size, CAST(a.active AS DOUBLE) / sz.cohort_size AS retention
FROM a JOIN sz USING (cohort)
