WITH fire AS (
    SELECT city, date, incident_count >= 5 OR total_acres >= 100 AS burning
    FROM fire_outlook
    WHERE is_forecast AND date > DATE '2025-09-15'
    QUALIFY rank() OVER (
        PARTITION BY city, date ORDER BY forecast_generated_at DESC NULLS FIRST
    ) = 1
), air AS (
    SELECT city, date, aqi
    FROM aqi_outlook
    WHERE is_forecast AND date > DATE '2025-09-15'
    QUALIFY rank() OVER (
        PARTITION BY city, date, parameter ORDER BY forecast_generated_at DESC NULLS FIRST
    ) = 1
)
SELECT city, min(date) FILTER (burning) AS next_fire_date,
    min(date) FILTER (aqi > 100) AS next_air_date,
    count(DISTINCT date) FILTER (burning) AS fire_days,
    count(DISTINCT date) FILTER (aqi > 100) AS air_days,
    count(DISTINCT date) FILTER (burning AND aqi > 100) AS both_days, max(aqi) AS peak_aqi
FROM fire FULL JOIN air USING (city, date)
GROUP BY city
HAVING bool_or(burning OR aqi > 100)
