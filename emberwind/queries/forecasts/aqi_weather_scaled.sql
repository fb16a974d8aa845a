WITH filled AS (
    SELECT city, date, parameter, aqi,
        coalesce(wind_speed_10m_max, avg(wind_speed_10m_max) OVER ()) AS wind,
        coalesce(temp_mean, avg(temp_mean) OVER ()) AS temp,
        coalesce(precipitation_sum, avg(precipitation_sum) OVER ()) AS precip,
        [min(wind_speed_10m_max) OVER (), min(temp_mean) OVER (), min(precipitation_sum) OVER ()]
            AS low,
        [max(wind_speed_10m_max) OVER (), max(temp_mean) OVER (), max(precipitation_sum) OVER ()]
            AS high,
        wind_speed_10m_max + temp_mean + precipitation_sum IS NULL AS is_imputed
    FROM aqi_daily LEFT JOIN weather_daily USING (city, date)
    WHERE date >= DATE '2020-09-15' AND aqi IS NOT NULL
)
SELECT * EXCLUDE (low, high, is_imputed),
    if(high[1] > low[1], (wind - low[1]) / (high[1] - low[1]), 0) AS wind_norm,
    if(high[2] > low[2], (temp - low[2]) / (high[2] - low[2]), 0) AS temp_norm,
    if(high[3] > low[3], (precip - low[3]) / (high[3] - low[3]), 0) AS precip_norm,
    is_imputed
FROM filled
