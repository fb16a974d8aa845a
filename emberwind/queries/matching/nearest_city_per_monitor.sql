SELECT m.aqsid, m.latitude, m.longitude, first(city ORDER BY distance_km, city) AS city,
    min(distance_km) AS distance_km, count(city) AS cities_in_range
FROM (SELECT DISTINCT aqsid, latitude, longitude FROM ${valid_readings}) m
LEFT JOIN ${monitor_radius_join} j
    ON m.aqsid IS NOT DISTINCT FROM j.aqsid
    AND m.latitude = j.latitude AND m.longitude = j.longitude
GROUP BY ALL
