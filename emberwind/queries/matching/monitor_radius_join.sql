SELECT aqsid, latitude, longitude, city, distance_km, count(*) AS readings,
    min(date) AS first_date, max(date) AS last_date
FROM ${reading_distances}
WHERE distance_km <= 60
GROUP BY ALL
