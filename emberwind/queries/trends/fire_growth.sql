WITH polls AS (
    SELECT city, incident_name, discovered_ms, fetched_at, max(acres) AS acres
    FROM ${polled_fires}
    WHERE fire_date IS NOT NULL
    GROUP BY ALL
), rated AS (
    SELECT *, (acres - lag(acres) OVER sized)
        / ((epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER sized) / 86400e6) AS rate
    FROM polls
    WINDOW sized AS (
        PARTITION BY city, incident_name, discovered_ms, acres IS NULL ORDER BY fetched_at
    )
)
SELECT city, incident_name, discovered_ms, count(*) AS polls,
    min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at,
    (epoch_us(min(fetched_at)) - discovered_ms * 1000) / 3600e6 AS delay_hours,
    arg_min(acres, fetched_at) AS first_acres, arg_max(acres, fetched_at) AS last_acres,
    arg_max(rate, fetched_at) AS last_rate, max(rate) AS peak_rate
FROM rated
GROUP BY city, incident_name, discovered_ms
