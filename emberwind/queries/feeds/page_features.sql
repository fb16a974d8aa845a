-- The attributes `a` of every feature on a good fire page.
SELECT source AS feed_table, request_id, page_offset, city, fetched_at,
    (generate_subscripts((doc -> 'features')::JSON[], 1) - 1)::INT AS position,
    unnest((doc -> 'features')::JSON[]) -> 'attributes' AS a
FROM ${judged_deliveries}
WHERE source LIKE 'fire%' AND reason IS NULL
