SELECT 'customer' AS entity, customer_zip_code_prefix AS zip, COUNT(*) AS entities,
       CAST(COUNT(*) AS DOUBLE) / (SELECT COUNT(*) FROM s_customers) AS share
FROM s_customers WHERE customer_zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM s_geolocation)
GROUP BY 2
UNION ALL
SELECT 'seller', seller_zip_code_prefix, COUNT(*), CAST(COUNT(*) AS DOUBLE) / (SELECT COUNT(*) FROM s_sellers)
FROM s_sellers WHERE seller_zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM s_geolocation)
GROUP BY 2
