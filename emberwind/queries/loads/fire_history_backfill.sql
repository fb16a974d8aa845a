WITH kept AS (
    SELECT * FROM ${fire_history_parse}
    WHERE fire_year >= 2019 AND date BETWEEN DATE '2020-09-16' AND DATE '2025-09-14'
), grid AS (
    SELECT city, DATE '2020-09-16' + unnest(range(1825))::INT AS date
    FROM (SELECT DISTINCT city FROM kept)
)
SELECT date, city, count(irwin_id) AS incident_count, coalesce(sum(gis_acres), 0) AS total_acres,
    avg(gis_acres) AS avg_acres, max(gis_acres) AS max_acres,
    mode(incident ORDER BY incident) AS most_common_incident,
    mode(agency ORDER BY agency) AS most_common_agency,
    mode(source ORDER BY source) AS most_common_source
FROM grid LEFT JOIN kept USING (city, date)
GROUP BY date, city
