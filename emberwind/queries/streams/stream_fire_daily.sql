WITH winners AS (
    SELECT request_id, city, request_date AS date
    FROM ${fire_page_assembly}
    JOIN (SELECT DISTINCT request_id, fetched_at FROM fire_current_pages) USING (request_id)
    WHERE feed = 'current' AND state = 'complete' AND fetched_at::DATE - request_date IN (0, 1)
    QUALIFY row_number() OVER (
        PARTITION BY city, request_date ORDER BY fetched_at DESC, request_id DESC
    ) = 1
), fires AS (
    SELECT w.city, w.date, incident_name AS incident, acres, agency, incident_type
    FROM winners w
    LEFT JOIN ${polled_fires} f ON f.request_id = w.request_id AND f.fire_date = w.date
)
SELECT * FROM ${refreshed_fire_days}
