-- Daily totals of the relation `fires`, which the including statement defines.
SELECT date, city, count(incident) AS incident_count,
    round_even(round(coalesce(sum(acres), 0) * 1e9) / 1e6, 0) / 1e3 AS total_acres,
    round_even(round(avg(acres) * 1e9) / 1e6, 0) / 1e3 AS avg_acres,
    round_even(round(max(acres) * 1e9) / 1e6, 0) / 1e3 AS max_acres,
    mode(incident ORDER BY incident) AS most_common_incident,
    mode(agency ORDER BY agency) AS most_common_agency,
    mode(incident_type ORDER BY incident_type) AS most_common_source
FROM fires
GROUP BY date, city
