WITH mix AS (
    SELECT city, date, if(bool_or(temp_max >= 35), 'yes', 'no') AS hot,
        if(bool_or(wind_speed_10m_max >= 40), 'yes', 'no') AS windy,
        if(bool_or(precipitation_sum > 0), 'yes', 'no') AS wet
    FROM weather_daily
    GROUP BY city, date
)
SELECT coalesce(hot, 'all') AS heat, coalesce(windy, 'all') AS wind, coalesce(wet, 'all') AS rain,
    count(*) AS days, count(*) FILTER (incident_count > 0) AS fire_days,
    fire_days / count(*) AS fire_day_share, avg(incident_count) AS mean_incidents,
    avg(coalesce(total_acres, 0)) AS mean_acres
FROM fire_daily JOIN mix USING (city, date)
WHERE incident_count IS NOT NULL
GROUP BY CUBE (hot, windy, wet)
HAVING count(*) > 0
