SELECT geolocation_city AS city, COUNT(DISTINCT geolocation_state) AS states,
       list_sort(list(DISTINCT geolocation_state)) AS state_list,
       COUNT(DISTINCT geolocation_zip_code_prefix) AS zips
FROM geo_norm GROUP BY 1 HAVING COUNT(DISTINCT geolocation_state) > 1
