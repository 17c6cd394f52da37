SELECT s.state, m.name AS state_name, s.rows FROM (
    SELECT trim(upper(geolocation_state), ' ') AS state, COUNT(*) AS rows FROM geolocation GROUP BY 1
) s LEFT JOIN state_map m ON s.state = m.code
