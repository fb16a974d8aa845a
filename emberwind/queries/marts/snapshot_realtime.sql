WITH features AS ${daily_features},
runs AS (
    SELECT run, max(date) AS date
    FROM generate_series(
        TIMESTAMP '2025-09-12 04:20:00', TIMESTAMP '2025-09-15 04:20:00', INTERVAL 1 DAY
    ) t(run)
    JOIN features ON date <= run
    GROUP BY run
), spans AS (
    SELECT date, lead(min(run)) OVER (ORDER BY date) AS valid_to FROM runs GROUP BY date
)
SELECT features.*, date::TIMESTAMP AS updated_at_ts,
    md5(concat_ws(chr(31), city, date, updated_at_ts, updated_at_ts)) AS scd_id,
    updated_at_ts AS updated_at, updated_at_ts AS valid_from, valid_to
FROM features JOIN spans USING (date)
QUALIFY count(*) OVER (PARTITION BY city, date) = 1
