, a AS (SELECT DISTINCT SellerKey, date_trunc('month', Date)::DATE AS month FROM star),
f AS (SELECT SellerKey, MIN(month) AS cohort FROM a GROUP BY 1),
sz AS (SELECT cohort, COUNT(*) AS cohort_size FROM f GROUP BY 1),
p AS (SELECT f.cohort, CAST(date_diff('month', f.cohort, a.month) AS INTEGER) AS months_since, COUNT(*) AS active
      FROM a JOIN f USING (SellerKey) GROUP BY 1, 2)
SELECT p.cohort, p.months_since, p.active, sz.cohort_size, CAST(p.active AS DOUBLE) / sz.cohort_size AS retention
FROM p JOIN sz USING (cohort)
