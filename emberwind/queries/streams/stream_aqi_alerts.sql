WITH high AS (
    SELECT response_id, city, fetched_at, max(aqi) AS peak
    FROM ${aqi_observation_parse}
    GROUP BY ALL
    HAVING peak > 100
), marked AS (
    SELECT *, fetched_at >= INTERVAL 36 HOUR
        + lag(fetched_at) OVER (PARTITION BY city ORDER BY fetched_at, response_id) AS starts
    FROM high
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY city ORDER BY fetched_at) AS alert
    FROM marked
)
SELECT city, min(fetched_at) AS started_at, max(fetched_at) AS last_seen_at, count(*) AS polls,
    max(peak) AS peak_aqi
FROM numbered
GROUP BY city, alert
