WITH air AS (
    SELECT city, fetched_at AS aqi_fetched_at, aqi, parameter
    FROM ${aqi_observation_parse}
    WHERE aqi >= 0
    QUALIFY row_number() OVER (
        PARTITION BY city ORDER BY fetched_at DESC, response_id DESC, aqi DESC, position
    ) = 1
), sky AS (
    SELECT city, fetched_at AS weather_fetched_at, temp_max, wind_speed_10m_max, precipitation_sum
    FROM ${weather_response_parse}
    WHERE feed = 'recent' AND date = fetched_at::DATE
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT * FROM air FULL JOIN sky USING (city)
