WITH hits AS (
    SELECT city, date, 'heat' AS hazard, temp_max AS value FROM weather_daily WHERE temp_max >= 35
    UNION ALL
    SELECT city, date, 'wind', wind_speed_10m_max FROM weather_daily WHERE wind_speed_10m_max >= 40
    UNION ALL SELECT city, date, 'air', aqi FROM aqi_daily WHERE aqi > 100
    UNION ALL SELECT city, date, 'fire', incident_count FROM fire_daily WHERE incident_count >= 5
), runs AS (
    SELECT *, date - (dense_rank() OVER (PARTITION BY city, hazard ORDER BY date))::INT AS run
    FROM hits
    WHERE city IS NOT NULL AND date IS NOT NULL
)
SELECT city, hazard, min(date) AS start_date, max(date) AS end_date,
    count(DISTINCT date)::INT AS days, max(value) AS peak,
    first(date ORDER BY value DESC, date) AS peak_date
FROM runs
GROUP BY city, hazard, run
