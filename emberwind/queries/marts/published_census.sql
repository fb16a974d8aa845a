SELECT table_name, city, count(*) AS row_count, min(date) AS first_date, max(date) AS last_date,
    coalesce(sum(incident_count), 0) AS incidents, coalesce(sum(total_acres), 0) AS acres
FROM (
    SELECT 'historical_analytics' AS table_name, * FROM ${historical_analytics}
    UNION ALL BY NAME SELECT 'realtime_analytics' AS table_name, * FROM ${realtime_analytics}
    UNION ALL BY NAME SELECT 'forecast_analytics' AS table_name, * FROM ${forecast_analytics}
    UNION ALL BY NAME
    SELECT 'fire_actual_and_forecast' AS table_name, * FROM ${fire_actual_and_forecast}
)
GROUP BY table_name, city
