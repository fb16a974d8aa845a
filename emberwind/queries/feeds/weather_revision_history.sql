WITH polled AS (
    SELECT *, [temp_max, temp_mean, temp_min, precipitation_sum, wind_speed_10m_max] AS tracked
    FROM ${weather_response_parse}
    WHERE feed = 'recent'
    QUALIFY response_id
        = max(response_id) OVER (PARTITION BY city, latitude, longitude, date, fetched_at)
), changes AS (
    SELECT * FROM polled
    QUALIFY tracked IS DISTINCT FROM
        lag(tracked) OVER (PARTITION BY city, latitude, longitude, date ORDER BY fetched_at)
)
SELECT city, latitude, longitude, date, (row_number() OVER in_order)::INT AS version,
    temp_max, temp_mean, temp_min, precipitation_sum, wind_speed_10m_max,
    fetched_at AS valid_from, lead(fetched_at) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY city, latitude, longitude, date ORDER BY fetched_at)
