SELECT * FROM weather_daily
UNION ALL
SELECT * EXCLUDE (response_id, feed, fetched_at)
FROM ${archive_days} ANTI JOIN weather_daily USING (city, date)
QUALIFY row_number() OVER (PARTITION BY city, date ORDER BY fetched_at DESC, response_id DESC) = 1
