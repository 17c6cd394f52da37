, v AS (SELECT upper(CustomerState) AS st, DeliveryDays AS d,
               ROW_NUMBER() OVER (PARTITION BY upper(CustomerState) ORDER BY DeliveryDays) AS rn,
               COUNT(*) OVER (PARTITION BY upper(CustomerState)) AS n
        FROM star WHERE DeliveryDays IS NOT NULL)
SELECT st AS CustomerState, ANY_VALUE(n) AS delivered_items,
       MIN(d) FILTER (WHERE rn >= ceil(0.5 * n)) AS p50,
       MIN(d) FILTER (WHERE rn >= ceil(0.9 * n)) AS p90,
       MIN(d) FILTER (WHERE rn >= ceil(0.99 * n)) AS p99
FROM v GROUP BY st
