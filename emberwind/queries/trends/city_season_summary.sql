WITH station AS (
    SELECT * FROM weather_daily
    WHERE temp_mean IS NOT NULL AND precipitation_sum IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city, date ORDER BY latitude DESC, longitude DESC) = 1
)
SELECT city, year(date)::INT AS year,
    CASE
        WHEN month(date) IN (12, 1, 2) THEN 'Winter'
        WHEN month(date) IN (3, 4, 5) THEN 'Spring'
        WHEN month(date) IN (6, 7, 8) THEN 'Summer'
        ELSE 'Fall'
    END AS season,
    count(*) AS days, count(*) FILTER (precipitation_sum > 0) AS rainy_days,
    count(*) FILTER (temp_max >= 35) AS heat_wave_days,
    count(*) FILTER (wind_speed_10m_max >= 40) AS high_wind_days,
    count(*) FILTER (aqi > 100) AS high_aqi_days, avg(temp_mean) AS mean_temp,
    avg(aqi) AS mean_aqi, max(aqi) AS max_aqi,
    sum(coalesce(incident_count, 0))::BIGINT AS incidents, sum(coalesce(total_acres, 0)) AS acres
FROM station
LEFT JOIN ${daily_aqi_peaks} USING (city, date)
LEFT JOIN fire_daily USING (city, date)
GROUP BY ALL
