SELECT city, table_name, min(date) AS first_date, max(date) AS last_date,
    count(DISTINCT date) AS days_present, (DATE '2025-09-15' - max(date))::INT AS lag_days,
    coalesce(max(date) < max(max(date)) OVER (PARTITION BY table_name), true) AS is_behind
FROM (
    SELECT city, unnest(['weather_daily', 'aqi_daily', 'fire_daily']) AS table_name FROM locations
)
LEFT JOIN ${daily_presence} USING (city, table_name)
GROUP BY city, table_name
