-- Every row of the five stored tables, as JSON.
SELECT 'weather_daily' AS table_name, city, date, to_json(t) AS content FROM weather_daily t
UNION ALL SELECT 'aqi_daily', city, date, to_json(t) FROM aqi_daily t
UNION ALL SELECT 'fire_daily', city, date, to_json(t) FROM fire_daily t
UNION ALL SELECT 'fire_outlook', city, date, to_json(t) FROM fire_outlook t
UNION ALL SELECT 'aqi_outlook', city, date, to_json(t) FROM aqi_outlook t
