-- The city-days of the three daily tables up to the run date, and whether each row is usable.
SELECT * FROM (
    SELECT 'weather_daily' AS table_name, city, date,
        temp_mean + precipitation_sum IS NOT NULL AS usable
    FROM weather_daily
    UNION ALL SELECT 'aqi_daily', city, date, aqi IS NOT NULL FROM aqi_daily
    UNION ALL SELECT 'fire_daily', city, date, incident_count IS NOT NULL FROM fire_daily
)
WHERE city IS NOT NULL AND date <= DATE '2025-09-15'
