WITH fire AS (
    SELECT DISTINCT ON (city, date) * FROM fire_outlook
    ORDER BY forecast_generated_at DESC NULLS FIRST
), air AS (
    SELECT DISTINCT ON (city, date, parameter) * FROM aqi_outlook
    ORDER BY forecast_generated_at DESC NULLS FIRST
)
SELECT city, date, COLUMNS('^incident_count|_acres$|^most_common_'),
    fire.forecast_generated_at AS wildfire_forecast_generated_at, aqi, parameter AS aqi_parameter,
    air.is_forecast AS aqi_is_forecast, air.forecast_generated_at AS aqi_forecast_generated_at,
    CASE
        WHEN month(date) IN (12, 1, 2) THEN 'Winter'
        WHEN month(date) IN (3, 4, 5) THEN 'Spring'
        WHEN month(date) IN (6, 7, 8) THEN 'Summer'
        ELSE 'Fall'
    END AS season,
    least(100, 2 * coalesce(incident_count, 0) + if(total_acres > 50, 20, 0)
        + if(max_acres > 20, 10, 0)) AS wildfire_risk_score,
    if(aqi <= 50, 'Good', if(aqi <= 100, 'Bad', 'Terrible')) AS aqi_range
FROM fire LEFT JOIN air USING (city, date)
