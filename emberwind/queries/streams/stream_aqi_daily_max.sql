SELECT city, date, parameter, aqi, fetched_at AS peak_fetched_at,
    max(fetched_at) OVER (PARTITION BY city, date) AS last_fetched_at
FROM ${stream_aqi_append}
QUALIFY row_number() OVER (PARTITION BY city, date ORDER BY aqi DESC, fetched_at, response_id) = 1
