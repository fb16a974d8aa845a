WITH weather AS (
    SELECT city, date > DATE '2025-09-15' - 14 AS is_recent,
        wind_speed_10m_max AS wind, temp_mean AS temp, precipitation_sum AS precip
    FROM weather_daily
    WHERE date BETWEEN DATE '2020-09-15' AND DATE '2025-09-15'
), scaled AS (
    SELECT city, is_recent, feature,
        (value - min(value) OVER alike) / nullif(max(value) OVER alike - min(value) OVER alike, 0)
            AS share
    FROM weather UNPIVOT INCLUDE NULLS (value FOR feature IN (wind, temp, precip))
    WINDOW alike AS (PARTITION BY feature)
), means AS (
    SELECT city, CASE feature WHEN 'wind' THEN 0.5 WHEN 'temp' THEN 0.3 ELSE -0.2 END AS weight,
        coalesce(avg(share), any_value(overall), 0) AS usual,
        coalesce(avg(share) FILTER (is_recent), usual) AS recent
    FROM (SELECT *, avg(share) OVER (PARTITION BY feature) AS overall FROM scaled)
    GROUP BY city, feature
), factors AS (
    SELECT city, 0.2 + sum(weight * usual) AS usual, 0.2 + sum(weight * recent) AS recent
    FROM means
    GROUP BY city
), peaks AS (
    SELECT city, trim(parameter, E' \t\r\n') AS parameter, date, max(aqi) AS aqi
    FROM aqi_daily
    WHERE aqi >= 0 AND parameter IS NOT NULL
        AND date BETWEEN DATE '2020-09-15' AND DATE '2025-09-15'
    GROUP BY ALL
), fires AS (
    SELECT DISTINCT ON (city, date) *
    FROM fire_outlook
    WHERE is_forecast AND date > DATE '2025-09-15'
    ORDER BY forecast_generated_at DESC NULLS FIRST
)
SELECT city, date, parameter, base_aqi,
    coalesce(usual + (recent - usual) * pow(0.5, (date - DATE '2025-09-15') / 7), 0)
        AS weather_factor,
    least(500, greatest(0, base_aqi + (1 + weather_factor)
        * (2 * coalesce(incident_count, 0) + 0.02 * coalesce(total_acres, 0)))) AS aqi
FROM fires
LEFT JOIN factors USING (city)
JOIN (SELECT city, parameter, avg(aqi) AS base_aqi FROM peaks GROUP BY ALL) USING (city)
