WITH expected AS (
    SELECT DATE '2020-09-16' + range::INT AS date,
        strftime(date, 'daily/%Y/%Y%m%d/daily_data_v2.dat') AS file_path
    FROM range(1825)
)
SELECT e.date, file_path, count(line) AS lines,
    count(*) FILTER (outcome = 'accepted') AS valid_readings,
    count(line) - count(DISTINCT line) AS repeated_lines,
    count(DISTINCT aqsid) FILTER (outcome = 'accepted') AS sites,
    if(lines = 0, 'missing', if(valid_readings = 0, 'unusable', 'ok')) AS state
FROM expected e LEFT JOIN ${judged_lines} USING (file_path)
GROUP BY e.date, file_path
