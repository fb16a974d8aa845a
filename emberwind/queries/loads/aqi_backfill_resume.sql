WITH chunks AS (
    SELECT DATE '2020-09-16' + range::INT AS chunk_start,
        least(chunk_start + 29, DATE '2025-09-14') AS chunk_end
    FROM range(0, 1825, 30)
)
SELECT chunk_start, chunk_end, count(city) AS row_count, count(DISTINCT city) AS cities,
    count(DISTINCT date) AS days, coalesce(sum(aqi), 0) AS aqi_sum
FROM chunks LEFT JOIN ${aqi_history_backfill} ON date BETWEEN chunk_start AND chunk_end
GROUP BY chunk_start, chunk_end
