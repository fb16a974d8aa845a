WITH polls AS (
    SELECT response_id, city, fetched_at, list_max((doc ->> '$[*].AQI')::DOUBLE[]) AS aqi
    FROM ${judged_deliveries}
    WHERE source = 'aqi_responses' AND reason IS NULL
)
SELECT p.*, w.response_id AS weather_response_id, w.fetched_at AS weather_fetched_at,
    temp_max, wind_speed_10m_max, precipitation_sum
FROM polls p
LEFT JOIN ${weather_response_parse} w
    ON w.feed = 'recent' AND w.city = p.city AND w.date = p.fetched_at::DATE
    AND w.fetched_at <= p.fetched_at
QUALIFY row_number() OVER (
    PARTITION BY p.response_id ORDER BY w.fetched_at DESC, w.response_id DESC
) = 1
