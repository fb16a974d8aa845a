-- A day is in view from the first run after it until it is more than 1,825 days old.
SELECT *, date::TIMESTAMP AS updated_at_ts,
    md5(concat_ws(chr(31), city, date, updated_at_ts, updated_at_ts)) AS scd_id,
    updated_at_ts AS updated_at, updated_at_ts AS valid_from,
    CASE
        WHEN date < DATE '2025-09-08' - 1825 THEN TIMESTAMP '2025-09-08 04:20:00'
        WHEN date < DATE '2025-09-15' - 1825 THEN TIMESTAMP '2025-09-15 04:20:00'
    END AS valid_to
FROM ${historical_analytics}
WHERE date BETWEEN DATE '2025-09-01' - 1825 AND DATE '2025-09-14'
QUALIFY count(*) OVER (PARTITION BY city, date) = 1
