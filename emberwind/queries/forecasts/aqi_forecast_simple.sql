WITH projected AS (
    SELECT *, base_aqi + (2 * incident_count + 0.02 * total_acres) * (1 + weather_factor * (
        SELECT (least(max(wind_norm), max(temp_norm), max(precip_norm)) > 0)::INT
        FROM ${aqi_weather_scaled}
    )) AS unrounded
    FROM ${forecast_days_with_baseline}
)
SELECT date, city, round_even(round(unrounded * 1e9) / 1e7, 0) / 100 AS aqi, true AS is_forecast,
    DATE '2025-09-15' AS forecast_generated_at
FROM projected
