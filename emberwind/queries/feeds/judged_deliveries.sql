-- The distinct deliveries of the four JSON feeds; `reason` is null for the good ones.
WITH landed AS (
    SELECT DISTINCT 'aqi_responses' AS source, * FROM aqi_responses
    UNION ALL BY NAME SELECT DISTINCT 'weather_responses' AS source, * FROM weather_responses
    UNION ALL BY NAME SELECT DISTINCT 'fire_history_pages' AS source, * FROM fire_history_pages
    UNION ALL BY NAME SELECT DISTINCT 'fire_current_pages' AS source, * FROM fire_current_pages
), parsed AS (
    SELECT *, TRY_CAST(body AS JSON) AS doc FROM landed
)
SELECT * EXCLUDE (body),
    CASE
        WHEN status IS DISTINCT FROM 200 THEN 'status'
        WHEN body IS NULL OR regexp_full_match(body, '\s*') THEN 'empty'
        WHEN json_type(doc) IS DISTINCT FROM if(source = 'aqi_responses', 'ARRAY', 'OBJECT')
            THEN 'malformed'
        WHEN list_contains(json_keys(doc), 'error') THEN 'error'
        WHEN source = 'weather_responses' AND json_array_length(doc, '/daily/time') > 0
            AND len(list_filter([
                'temperature_2m_max', 'temperature_2m_mean', 'temperature_2m_min',
                'apparent_temperature_max', 'apparent_temperature_mean', 'apparent_temperature_min',
                'precipitation_sum', 'rain_sum', 'precipitation_hours',
                'precipitation_probability_max', 'precipitation_probability_mean',
                'precipitation_probability_min', 'weather_code', 'wind_speed_10m_max',
                'wind_direction_10m_dominant', 'uv_index_max', 'uv_index_clear_sky_max'
            ], lambda m: json_array_length(doc, '/daily/' || m)
                = json_array_length(doc, '/daily/time'))) < 17 THEN 'uneven'
    END AS reason
FROM parsed
