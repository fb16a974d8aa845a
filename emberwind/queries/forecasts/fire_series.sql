-- The daily fire table with one row per measure.
SELECT city, date, unnest(['incident_count', 'total_acres', 'avg_acres', 'max_acres']) AS measure,
    coalesce(unnest([incident_count, total_acres, avg_acres, max_acres]), 0) AS value
FROM fire_daily
