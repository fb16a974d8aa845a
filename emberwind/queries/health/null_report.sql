WITH counts AS (
    SELECT 'weather_daily' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM weather_daily
    UNION ALL BY NAME
    SELECT 'aqi_daily' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM aqi_daily
    UNION ALL BY NAME
    SELECT 'fire_daily' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM fire_daily
    UNION ALL BY NAME
    SELECT 'fire_outlook' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM fire_outlook
    UNION ALL BY NAME
    SELECT 'aqi_outlook' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM aqi_outlook
)
SELECT table_name, column_name, row_count, row_count - filled AS null_count,
    null_count / nullif(row_count, 0) AS null_share,
    null_count = 0 OR column_name NOT IN ('city', 'date') AS passed
FROM (
    UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE filled
)
