WITH scaled AS ${aqi_weather_scaled},
leaders AS (
    SELECT city, trim(parameter, E' \t\r\n') AS dominant_pollutant, avg(aqi) AS pollutant_aqi
    FROM scaled
    WHERE parameter IS NOT NULL
    GROUP BY city, dominant_pollutant
    QUALIFY rank() OVER (PARTITION BY city ORDER BY pollutant_aqi DESC, dominant_pollutant) = 1
)
SELECT city, count(*) AS history_rows, avg(aqi) AS base_aqi,
    avg(0.5 * wind_norm + 0.3 * temp_norm + 0.2 * (1 - precip_norm)) AS weather_factor,
    dominant_pollutant, pollutant_aqi
FROM scaled LEFT JOIN leaders USING (city)
WHERE city IS NOT NULL
GROUP BY ALL
