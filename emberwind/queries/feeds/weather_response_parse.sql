WITH days AS (
    SELECT response_id, feed, fetched_at, lat AS latitude, lon AS longitude,
        unnest((d -> 'time')::VARCHAR[]) AS date,
        unnest((d -> 'temperature_2m_max')::DOUBLE[]) AS temp_max,
        unnest((d -> 'temperature_2m_mean')::DOUBLE[]) AS temp_mean,
        unnest((d -> 'temperature_2m_min')::DOUBLE[]) AS temp_min,
        unnest((d -> 'apparent_temperature_max')::DOUBLE[]) AS apparent_temp_max,
        unnest((d -> 'apparent_temperature_mean')::DOUBLE[]) AS apparent_temp_mean,
        unnest((d -> 'apparent_temperature_min')::DOUBLE[]) AS apparent_temp_min,
        unnest((d -> 'precipitation_sum')::DOUBLE[]) AS precipitation_sum,
        unnest((d -> 'rain_sum')::DOUBLE[]) AS rain_sum,
        unnest((d -> 'precipitation_hours')::DOUBLE[]) AS precipitation_hours,
        unnest((d -> 'precipitation_probability_max')::DOUBLE[]) AS precipitation_probability_max,
        unnest((d -> 'precipitation_probability_mean')::DOUBLE[]) AS precipitation_probability_mean,
        unnest((d -> 'precipitation_probability_min')::DOUBLE[]) AS precipitation_probability_min,
        unnest((d -> 'weather_code')::DOUBLE[])::BIGINT::VARCHAR AS weather_code,
        unnest((d -> 'wind_speed_10m_max')::DOUBLE[]) AS wind_speed_10m_max,
        unnest((d -> 'wind_direction_10m_dominant')::DOUBLE[]) AS wind_direction_10m_dominant,
        unnest((d -> 'uv_index_max')::DOUBLE[]) AS uv_index_max,
        unnest((d -> 'uv_index_clear_sky_max')::DOUBLE[]) AS uv_index_clear_sky_max,
        city
    FROM (SELECT *, doc -> 'daily' AS d FROM ${judged_deliveries})
    WHERE source = 'weather_responses' AND reason IS NULL
)
SELECT * REPLACE (TRY_CAST(date AS DATE) AS date)
FROM days
WHERE regexp_full_match(days.date, '\d{4}-\d\d-\d\d') AND TRY_CAST(days.date AS DATE) IS NOT NULL
