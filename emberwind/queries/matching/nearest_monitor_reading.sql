SELECT city, date, parameter_name AS parameter, line_id, aqsid, site_name, aqi, distance_km
FROM ${reading_distances}
WHERE distance_km <= 40.2336 AND parameter_name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY city, date, parameter_name ORDER BY distance_km, aqsid NULLS LAST, line_id DESC
) = 1
