WITH paged AS (
    SELECT split_part(source, '_', 2) AS feed, request_id, city, request_date, page_offset, reason,
        if(reason IS NULL, coalesce(json_array_length(doc, '/features'), 0), 0)::BIGINT AS size,
        coalesce((doc ->> 'exceededTransferLimit') = 'true', false) AS more,
        lead(page_offset) OVER (PARTITION BY source, request_id ORDER BY page_offset) AS next_offset
    FROM ${judged_deliveries}
    WHERE source LIKE 'fire%'
)
SELECT feed, request_id, city, request_date, count(*) AS pages, count(reason) AS bad_pages,
    sum(size)::BIGINT AS features,
    CASE
        WHEN count(reason) > 0 THEN 'failed'
        WHEN min(page_offset) <> 0 OR bool_or(next_offset <> page_offset + size)
            OR bool_or(next_offset IS NOT NULL AND NOT more) THEN 'gap'
        WHEN arg_max(more, page_offset) THEN 'truncated'
        ELSE 'complete'
    END AS state
FROM paged
GROUP BY feed, request_id, city, request_date
