-- A version lasts for as many consecutive runs as see its key.
WITH seen AS (
    (WITH issue AS (SELECT 1 AS turn, DATE '2025-06-16' AS issued) FROM ${forecast_mart_of_issue})
    UNION ALL
    (WITH issue AS (SELECT 2 AS turn, DATE '2025-09-13' AS issued) FROM ${forecast_mart_of_issue})
    UNION ALL
    (WITH issue AS (SELECT 3 AS turn, DATE '2025-09-14' AS issued) FROM ${forecast_mart_of_issue})
), counted AS (
    SELECT *, coalesce(aqi_parameter, 'UNKNOWN') AS pollutant,
        row_number() OVER (PARTITION BY city, date, pollutant ORDER BY turn) AS sighting,
        ['2025-06-16 04:20:00', '2025-09-13 04:20:00', '2025-09-14 04:20:00']::TIMESTAMP[] AS runs
    FROM seen
)
SELECT * EXCLUDE (turn, pollutant, sighting, runs), date::TIMESTAMP AS updated_at_ts,
    md5(concat_ws(chr(31), city, date, pollutant, if(sighting = 1, updated_at_ts, runs[turn]),
        updated_at_ts)) AS scd_id,
    updated_at_ts AS updated_at, if(sighting = 1, updated_at_ts, runs[turn]) AS valid_from,
    runs[1 + max(turn) OVER unbroken] AS valid_to
FROM counted
WINDOW unbroken AS (PARTITION BY city, date, pollutant, turn - sighting)
QUALIFY turn = min(turn) OVER unbroken
