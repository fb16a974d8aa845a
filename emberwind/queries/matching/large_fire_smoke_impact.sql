WITH large AS (
    SELECT *, (min_lat + max_lat) / 2 AS lat, (min_lon + max_lon) / 2 AS lon
    FROM ${dated_perimeters}
    WHERE has_box AND acres >= 100 AND fire_date IS NOT NULL
), near AS (
    SELECT perimeter_id, date, aqi
    FROM large JOIN ${valid_readings} ON date BETWEEN fire_date - 3 AND fire_date + 2
    WHERE 2 * 6371 * asin(least(1, sqrt(sin(radians(latitude - lat) / 2) ^ 2
        + cos(radians(lat)) * cos(radians(latitude)) * sin(radians(longitude - lon) / 2) ^ 2)))
        <= 60
)
SELECT perimeter_id, fire_date, acres,
    count(aqi) FILTER (date < fire_date) AS readings_before,
    avg(aqi) FILTER (date < fire_date) AS mean_aqi_before,
    count(aqi) FILTER (date >= fire_date) AS readings_after,
    avg(aqi) FILTER (date >= fire_date) AS mean_aqi_after,
    max(aqi) FILTER (date >= fire_date) AS max_aqi_after
FROM large LEFT JOIN near USING (perimeter_id)
GROUP BY ALL
