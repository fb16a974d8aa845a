WITH measures AS (
    SELECT city, date, map(list(measure), list(forecast)) AS by_name FROM ${fire_terms} GROUP BY ALL
), ahead AS (
    SELECT range::INT AS horizon_day, DATE '2025-09-15' + horizon_day AS date, month(date) AS month
    FROM range(1, 366)
)
SELECT date, city, coalesce(by_name['incident_count'], 0) AS incident_count,
    coalesce(by_name['total_acres'], 0) AS total_acres,
    coalesce(by_name['avg_acres'], 0) AS avg_acres, coalesce(by_name['max_acres'], 0) AS max_acres,
    COLUMNS('most_common_.*'), true AS is_forecast, horizon_day,
    DATE '2025-09-15' AS forecast_generated_at
FROM ${fire_month_labels} JOIN ahead USING (month) LEFT JOIN measures USING (city, date)
