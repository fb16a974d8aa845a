WITH sides AS (
    SELECT 'weather_daily' AS table_name, true AS is_stored, * FROM weather_daily
    UNION ALL BY NAME SELECT 'aqi_daily' AS table_name, true AS is_stored, * FROM aqi_daily
    UNION ALL BY NAME SELECT 'fire_daily' AS table_name, true AS is_stored, * FROM fire_daily
    UNION ALL BY NAME
    SELECT 'weather_daily' AS table_name, false AS is_stored, * FROM ${weather_history_backfill}
    UNION ALL BY NAME
    SELECT 'aqi_daily' AS table_name, false AS is_stored, * FROM ${aqi_history_backfill}
    UNION ALL BY NAME
    SELECT 'fire_daily' AS table_name, false AS is_stored, * FROM ${fire_history_backfill}
), days AS (
    SELECT table_name, measure, city, date,
        max(value) FILTER (is_stored) AS stored, max(value) FILTER (NOT is_stored) AS backfilled,
        CASE
            WHEN bool_and(is_stored) THEN 'lost'
            WHEN bool_and(NOT is_stored) THEN 'added'
            WHEN stored IS NULL AND backfilled IS NULL THEN 'same'
            WHEN abs(stored - backfilled) <= 1e-6 THEN 'same'
            ELSE 'changed'
        END AS outcome
    FROM sides UNPIVOT INCLUDE NULLS (value FOR measure IN (
        temp_mean, precipitation_sum, wind_speed_10m_max, aqi, incident_count, total_acres
    ))
    WHERE city IS NOT NULL AND date IS NOT NULL AND table_name = CASE
        WHEN measure = 'aqi' THEN 'aqi_daily'
        WHEN measure IN ('incident_count', 'total_acres') THEN 'fire_daily'
        ELSE 'weather_daily'
    END
    GROUP BY table_name, measure, city, date
)
SELECT table_name, measure, city, year(date)::INT AS year,
    count(*) FILTER (outcome = 'lost') AS lost_days,
    count(*) FILTER (outcome = 'added') AS added_days,
    count(*) FILTER (outcome = 'same') AS same_days,
    count(*) FILTER (outcome = 'changed') AS changed_days,
    max(abs(stored - backfilled)) FILTER (outcome = 'changed') AS max_change
FROM days
GROUP BY ALL
