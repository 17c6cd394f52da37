, st AS (
    SELECT geolocation_zip_code_prefix AS zip,
           COUNT(DISTINCT (geolocation_city, geolocation_state)) AS raw,
           COUNT(DISTINCT (trim(lower(geolocation_city), ' '), trim(upper(geolocation_state), ' '))) AS case_space
    FROM geolocation GROUP BY 1
), acc AS (
    SELECT geolocation_zip_code_prefix AS zip, COUNT(DISTINCT (geolocation_city, geolocation_state)) AS accents
    FROM geo_norm GROUP BY 1
), j AS (SELECT st.*, acc.accents FROM st JOIN acc ON st.zip = acc.zip)
SELECT 'raw' AS stage, COUNT(*) AS zips, COUNT(*) FILTER (WHERE raw > 1) AS ambiguous_zips FROM j
UNION ALL SELECT 'case_space', COUNT(*), COUNT(*) FILTER (WHERE case_space > 1) FROM j
UNION ALL SELECT 'accents', COUNT(*), COUNT(*) FILTER (WHERE accents > 1) FROM j
