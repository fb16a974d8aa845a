WITH bad_days AS (
    SELECT city, date, lat, lon, max(aqi) AS aqi
    FROM aqi_daily JOIN ${valid_cities} USING (city)
    WHERE date IS NOT NULL
    GROUP BY ALL
    HAVING max(aqi) > 100
), winds AS (
    SELECT city, date, wind_direction_10m_dominant AS wind_direction
    FROM weather_daily
    QUALIFY row_number() OVER (PARTITION BY city, date ORDER BY latitude DESC, longitude DESC) = 1
), fires AS (
    SELECT city, date, perimeter_id, near.incident, near.acres,
        radians(lat) AS here, radians((min_lat + max_lat) / 2) AS there,
        radians((min_lon + max_lon) / 2 - lon) AS east,
        degrees(atan2(sin(east) * cos(there),
            cos(here) * sin(there) - sin(here) * cos(there) * cos(east))) AS bearing
    FROM bad_days
    JOIN ${fire_envelope_join} near USING (city)
    JOIN fire_perimeters USING (perimeter_id)
    WHERE date - fire_date BETWEEN 0 AND 7
    QUALIFY near.irwin_id IS NULL OR row_number() OVER (
        PARTITION BY city, date, near.irwin_id ORDER BY near.acres DESC, perimeter_id
    ) = 1
), judged AS (
    SELECT *, abs(bearing - wind_direction) % 360 NOT BETWEEN 90 AND 270 AS is_upwind
    FROM bad_days LEFT JOIN winds USING (city, date) LEFT JOIN fires USING (city, date)
)
SELECT city, date, aqi, wind_direction, count(perimeter_id) AS fires,
    coalesce(sum(acres), 0) AS total_acres,
    if(wind_direction IS NULL, NULL, count(*) FILTER (is_upwind)) AS upwind_fires,
    first(perimeter_id ORDER BY acres DESC, perimeter_id) FILTER (is_upwind) AS source_perimeter_id,
    first(incident ORDER BY acres DESC, perimeter_id) FILTER (is_upwind) AS source_incident,
    first(acres ORDER BY acres DESC, perimeter_id) FILTER (is_upwind) AS source_acres
FROM judged
GROUP BY city, date, aqi, wind_direction
