WITH found AS (
    SELECT source, fetched_at::DATE AS fetch_date, unnest(CASE source
        WHEN 'aqi_responses' THEN json_extract(doc, '$[*]')
        WHEN 'weather_responses' THEN [json_extract(doc, '$.daily')]
        ELSE json_extract(doc, '$.features[*].attributes')
    END) AS record
    FROM ${judged_deliveries}
    WHERE reason IS NULL OR reason = 'uneven'
), records AS (
    SELECT *, count(*) OVER (PARTITION BY source, fetch_date) AS all_records,
        min(fetch_date) OVER (PARTITION BY source) AS first_day
    FROM found
    WHERE json_type(record) = 'OBJECT'
), expectations (source, expected) AS (
    VALUES ('aqi_responses', ['DateObserved', 'ParameterName', 'AQI']),
    ('weather_responses', [
        'time', 'temperature_2m_max', 'temperature_2m_mean', 'temperature_2m_min',
        'apparent_temperature_max', 'apparent_temperature_mean', 'apparent_temperature_min',
        'precipitation_sum', 'rain_sum', 'precipitation_hours',
        'precipitation_probability_max', 'precipitation_probability_mean',
        'precipitation_probability_min', 'weather_code', 'wind_speed_10m_max',
        'wind_direction_10m_dominant', 'uv_index_max', 'uv_index_clear_sky_max'
    ]),
    ('fire_history_pages', [
        'IRWINID', 'INCIDENT', 'AGENCY', 'SOURCE', 'DATE_CUR', 'GIS_ACRES', 'FIRE_YEAR_INT'
    ]),
    ('fire_current_pages', [
        'attr_IncidentName', 'poly_IncidentName', 'attr_POOResponsibleAgency',
        'attr_FireBehaviorGeneral', 'attr_IncidentTypeCategory', 'attr_CalculatedAcres',
        'attr_FireDiscoveryDateTime', 'poly_DateCurrent'
    ])
), fields AS (
    SELECT *, unnest(list_distinct(json_keys(record) || expected)) AS field
    FROM records JOIN expectations USING (source)
), kinds AS (
    SELECT source, fetch_date, field, all_records, first_day,
        CASE coalesce(json_type(record, '/' || replace(replace(field, '~', '~0'), '/', '~1')), '')
            WHEN '' THEN 'missing' WHEN 'VARCHAR' THEN 'string' WHEN 'NULL' THEN 'null'
            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
            ELSE 'number'
        END AS kind,
        list_contains(expected, field) AS is_expected, count(*) AS records
    FROM fields
    GROUP BY ALL
)
SELECT source, fetch_date, field, kind, records, records / all_records AS share, is_expected,
    fetch_date > first_day
        AND fetch_date = min(fetch_date) OVER (PARTITION BY source, field, kind) AS is_new
FROM kinds
