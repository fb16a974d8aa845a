WITH projected AS (
    SELECT *, 2 * coalesce(incident_count, 0) + 0.02 * coalesce(total_acres, 0) AS smoke,
        coalesce(base_aqi, 50) + smoke * (1 + coalesce(weather_factor, 0)) AS unbounded
    FROM ${forecast_days_with_baseline}
)
SELECT date, city,
    round_even(round(least(greatest(unbounded, 0), 500) * 1e9) / 1e7, 0) / 100 AS aqi,
    dominant_pollutant AS parameter, true AS is_forecast, DATE '2025-09-15' AS forecast_generated_at
FROM projected
