SELECT DISTINCT city, fire_date AS date, incident_name, discovered_ms
FROM ${polled_fires}
WHERE fetched_at::DATE - fire_date IN (0, 1)
