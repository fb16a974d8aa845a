SELECT * EXCLUDE (response_id, feed, fetched_at)
FROM ${archive_days}
QUALIFY row_number() OVER (
    PARTITION BY latitude, longitude, date, city ORDER BY fetched_at DESC, response_id DESC
) = 1
