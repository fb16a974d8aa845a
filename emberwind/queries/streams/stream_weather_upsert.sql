SELECT * EXCLUDE (response_id, feed, fetched_at) REPLACE (
    round_even(round(temp_max * 100, 7), 0) / 100 AS temp_max,
    round_even(round(temp_mean * 100, 7), 0) / 100 AS temp_mean,
    round_even(round(temp_min * 100, 7), 0) / 100 AS temp_min,
    round_even(round(apparent_temp_max * 100, 7), 0) / 100 AS apparent_temp_max,
    round_even(round(apparent_temp_mean * 100, 7), 0) / 100 AS apparent_temp_mean,
    round_even(round(apparent_temp_min * 100, 7), 0) / 100 AS apparent_temp_min,
    round_even(round(precipitation_sum * 100, 7), 0) / 100 AS precipitation_sum,
    round_even(round(rain_sum * 100, 7), 0) / 100 AS rain_sum,
    round_even(round(wind_speed_10m_max * 100, 7), 0) / 100 AS wind_speed_10m_max,
    round_even(round(uv_index_max * 100, 7), 0) / 100 AS uv_index_max,
    round_even(round(uv_index_clear_sky_max * 100, 7), 0) / 100 AS uv_index_clear_sky_max
)
FROM ${weather_response_parse}
WHERE feed = 'recent'
QUALIFY row_number() OVER (
    PARTITION BY latitude, longitude, date, city ORDER BY fetched_at DESC, response_id DESC
) = 1
