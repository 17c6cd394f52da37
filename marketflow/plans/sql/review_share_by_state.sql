SELECT upper(CustomerState) AS CustomerState, ReviewScore, COUNT(*) AS reviewed_items,
       CAST(COUNT(*) AS DOUBLE) / SUM(COUNT(*)) OVER (PARTITION BY upper(CustomerState)) AS share
FROM star WHERE ReviewScore IS NOT NULL GROUP BY 1, 2
