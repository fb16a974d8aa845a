WITH planned AS (
    SELECT city, chunk, DATE '2025-09-14' - 365 * chunk - 364 AS chunk_start,
        chunk_start + 364 AS chunk_end, lat AS latitude, lon AS longitude
    FROM (SELECT *, unnest(range(5))::INT AS chunk FROM ${valid_cities})
), tried AS (
    SELECT response_id, r.city, request_date AS chunk_end,
        count(DISTINCT date) FILTER (request_date - date BETWEEN 0 AND 364) AS days
    FROM weather_responses r LEFT JOIN ${weather_response_parse} USING (response_id)
    WHERE r.feed = 'archive'
    GROUP BY ALL
)
SELECT planned.*, count(response_id) AS attempts, coalesce(max(days) = 365, false) AS done
FROM planned LEFT JOIN tried USING (city, chunk_end)
GROUP BY ALL
