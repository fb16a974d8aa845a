SELECT source, coalesce(response_id, request_id) AS delivery_id,
    coalesce(page_offset, 0) AS page_offset, city, fetched_at, status, reason
FROM ${judged_deliveries}
WHERE reason IS NOT NULL
