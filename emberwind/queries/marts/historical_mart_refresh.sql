WITH new_weather AS ${weather_daily_upsert},
new_aqi AS ${aqi_daily_append},
new_fires AS ${fire_daily_upsert}
SELECT * FROM (
    WITH weather_daily AS (FROM new_weather), aqi_daily AS (FROM new_aqi),
        fire_daily AS (FROM new_fires)
    SELECT * FROM ${historical_analytics}
)
