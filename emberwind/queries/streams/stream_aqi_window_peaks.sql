SELECT city, time_bucket(INTERVAL 6 HOUR, fetched_at) AS window_start, parameter, aqi,
    fetched_at AS peak_fetched_at
FROM ${aqi_observation_parse}
WHERE aqi >= 0
QUALIFY row_number() OVER (
    PARTITION BY city, window_start ORDER BY aqi DESC, fetched_at, response_id, position
) = 1
