WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY date, city
        ORDER BY aqi DESC, aqsid, parameter_name, site_name, latitude, longitude
    ) AS place
    FROM ${reading_distances}
    WHERE distance_km <= 60 AND date BETWEEN DATE '2020-09-16' AND DATE '2025-09-14'
)
SELECT date, city, arg_min(site_name, place) AS site_name,
    arg_min(parameter_name, place) AS parameter, max(aqi) AS aqi,
    arg_min(latitude, place) AS latitude, arg_min(longitude, place) AS longitude,
    arg_min(distance_km, place) AS distance_km, arg_min(aqsid, place) AS aqsid
FROM ranked
GROUP BY date, city
