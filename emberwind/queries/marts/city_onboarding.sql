WITH new_weather AS (
    FROM weather_daily
    UNION ALL BY NAME
    FROM ${weather_history_backfill}
    SEMI JOIN ${valid_cities} USING (city) ANTI JOIN weather_daily USING (city)
), new_aqi AS (
    FROM aqi_daily
    UNION ALL BY NAME
    FROM ${aqi_history_backfill} ANTI JOIN aqi_daily USING (city)
), new_fires AS (
    FROM fire_daily
    UNION ALL BY NAME
    FROM ${fire_history_backfill}
    SEMI JOIN ${valid_cities} USING (city) ANTI JOIN fire_daily USING (city)
)
SELECT * FROM (
    WITH weather_daily AS (FROM new_weather), aqi_daily AS (FROM new_aqi),
        fire_daily AS (FROM new_fires)
    SELECT * FROM ${historical_analytics}
)
