SELECT response_id, date, city, fetched_at, parameter, aqi
FROM ${aqi_observation_parse}
WHERE date IS NOT NULL AND aqi IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY response_id, date ORDER BY aqi DESC, position) = 1
