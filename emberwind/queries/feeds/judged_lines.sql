-- Every monitor line with its fields and its outcome.
WITH split AS (
    SELECT *, list_transform(string_split(line, '|'), lambda x: nullif(nullif(x, ''), 'N/A')) AS f
    FROM monitor_lines
), numbers AS (
    SELECT *, list_transform(
        list_transform(f, lambda x: TRY_CAST(
            regexp_extract(x, '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE)),
        lambda x: if(isfinite(x), x, NULL)) AS n
    FROM split
)
SELECT line_id, agency, file_path, line,
    strptime(split_part(file_path, '/', 3), '%Y%m%d')::DATE AS date,
    f[2] AS aqsid, f[3] AS site_name, f[4] AS parameter_name, f[5] AS reporting_units,
    n[6] AS value, f[7] AS averaging_period, f[8] AS data_source, n[9] AS aqi,
    f[10] AS aqi_category, n[11] AS latitude, n[12] AS longitude, f[13] AS full_aqsid,
    CASE
        WHEN trim(line, ' ') = '' THEN 'blank'
        WHEN len(f) > 13 THEN 'too_many_fields'
        WHEN n[9] IS NULL THEN 'no_aqi'
        WHEN n[9] < 0 THEN 'negative_aqi'
        WHEN abs(n[11]) <= 90 AND abs(n[12]) <= 180 THEN 'accepted'
        ELSE 'bad_position'
    END AS outcome
FROM numbers
