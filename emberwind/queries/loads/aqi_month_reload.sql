SELECT * FROM aqi_daily
WHERE date IS NULL OR date NOT BETWEEN DATE '2025-06-01' AND DATE '2025-08-31'
UNION ALL
SELECT * FROM ${aqi_history_backfill} WHERE date BETWEEN DATE '2025-06-01' AND DATE '2025-08-31'
