WITH polled AS ${stream_weather_upsert}
SELECT * FROM weather_daily ANTI JOIN polled USING (latitude, longitude, date, city)
UNION ALL
SELECT * FROM polled
