-- The newest issue of each forecast fire day, with what is known about its city's air.
SELECT * FROM fire_outlook LEFT JOIN ${city_aqi_baseline} USING (city)
WHERE is_forecast
    AND EXISTS (SELECT 1 FROM aqi_daily a WHERE a.date >= DATE '2020-09-15' AND a.aqi IS NOT NULL)
QUALIFY rank() OVER (PARTITION BY city, date ORDER BY forecast_generated_at DESC NULLS FIRST) = 1
