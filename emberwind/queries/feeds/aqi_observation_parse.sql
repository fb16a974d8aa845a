WITH items AS (
    SELECT response_id, city, fetched_at, unnest(doc::JSON[]) AS item,
        generate_subscripts(doc::JSON[], 1) AS place
    FROM ${judged_deliveries}
    WHERE source = 'aqi_responses' AND reason IS NULL
)
SELECT response_id, (place - 1)::INT AS position, city, fetched_at,
    TRY_CAST(regexp_extract(item ->> 'DateObserved', '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS date,
    item ->> 'ParameterName' AS parameter, (item ->> 'AQI')::DOUBLE AS aqi
FROM items
