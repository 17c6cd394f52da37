SELECT ReviewScore, COUNT(*) AS reviewed_items,
       CAST(COUNT(*) AS DOUBLE) / (SELECT COUNT(*) FROM fact WHERE ReviewScore IS NOT NULL) AS share
FROM fact WHERE ReviewScore IS NOT NULL GROUP BY ReviewScore
