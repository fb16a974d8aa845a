WITH fires AS (
    SELECT city, fire_date AS date, bool_or(fetched_at::DATE - fire_date IN (0, 1)) AS timely,
        max(acres) FILTER (fetched_at::DATE - fire_date IN (0, 1)) AS acres
    FROM ${polled_fires}
    WHERE fire_date IS NOT NULL
    GROUP BY city, fire_date, incident_name, discovered_ms
)
SELECT city, date, count(*) FILTER (timely) AS timely_fires,
    count(*) FILTER (NOT timely) AS late_fires, coalesce(sum(acres), 0) AS timely_acres
FROM fires
GROUP BY city, date
