SELECT city, date, count(*) OVER (PARTITION BY city, date) AS readings, line_id, aqi, aqsid,
    parameter_name AS parameter
FROM ${reading_distances}
WHERE distance_km <= 60
QUALIFY row_number() OVER (PARTITION BY city, date ORDER BY aqi DESC, line_id) = 1
