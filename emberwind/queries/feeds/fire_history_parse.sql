SELECT request_id, page_offset, position, city, a ->> 'IRWINID' AS irwin_id,
    a ->> 'INCIDENT' AS incident,
    TRY_CAST(regexp_extract(a ->> 'GIS_ACRES', '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$')
        AS DOUBLE) AS gis_acres,
    a ->> 'DATE_CUR' AS date_cur,
    try_strptime(regexp_extract(date_cur, '^(\d{8}|\d{14}|\d{4}-\d\d-\d\d)$'),
        ['%Y%m%d', '%Y%m%d%H%M%S', '%Y-%m-%d'])::DATE AS date,
    (a ->> 'FIRE_YEAR_INT')::INT AS fire_year, a ->> 'AGENCY' AS agency, a ->> 'SOURCE' AS source
FROM ${page_features}
WHERE feed_table = 'fire_history_pages'
