WITH sites AS (
    SELECT city, date, avg(aqi) AS avg_aqi, site_name, parameter,
        CASE
            WHEN avg_aqi <= 50 THEN 'Good'
            WHEN avg_aqi <= 100 THEN 'Moderate'
            WHEN avg_aqi <= 150 THEN 'Unhealthy for Sensitive Groups'
            WHEN avg_aqi <= 200 THEN 'Unhealthy'
            WHEN avg_aqi <= 300 THEN 'Very Unhealthy'
            ELSE 'Hazardous'
        END AS aqi_label
    FROM aqi_daily
    GROUP BY city, date, site_name, parameter
)
SELECT city, date, latitude, longitude, year(date)::INT AS year, month(date)::INT AS month,
    day(date)::INT AS day,
    w.* EXCLUDE (city, date, latitude, longitude, wind_speed_10m_max, wind_direction_10m_dominant),
    wind_speed_10m_max,
    CASE
        WHEN month(date) IN (12, 1, 2) THEN 'Winter'
        WHEN month(date) IN (3, 4, 5) THEN 'Spring'
        WHEN month(date) IN (6, 7, 8) THEN 'Summer'
        ELSE 'Fall'
    END AS season,
    (precipitation_sum > 0)::INT AS is_rainy_day,
    (precipitation_sum >= 10)::INT AS is_heavy_rain_day,
    if(wind_speed_10m_max IS NULL, NULL, greatest(0, least(100,
        100 - 3 * greatest(temp_mean - 25, 15 - temp_mean, 0) - wind_speed_10m_max / 2
            - 10 * is_rainy_day
    ))) AS comfort_score,
    sites.* EXCLUDE (city, date), f.* EXCLUDE (city, date),
    if(incident_count IS NULL, NULL,
        least(100, 2 * incident_count + if(total_acres > 50, 20, 0) + if(max_acres > 20, 10, 0)))
        AS wildfire_risk_score,
    CASE
        WHEN is_heavy_rain_day = 1 THEN 'Heavy Rain'
        WHEN is_rainy_day = 1 THEN 'Rain'
        WHEN uv_index_clear_sky_max >= 7 THEN 'Sunny'
        ELSE 'Clear Skies'
    END AS weather_type
FROM weather_daily w
LEFT JOIN sites USING (city, date)
LEFT JOIN fire_daily f USING (city, date)
WHERE temp_mean IS NOT NULL AND precipitation_sum IS NOT NULL
