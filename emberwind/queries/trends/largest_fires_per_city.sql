SELECT city,
    (row_number() OVER (PARTITION BY city ORDER BY max(gis_acres) DESC, irwin_id))::INT
        AS size_rank,
    irwin_id, first(incident ORDER BY gis_acres DESC, incident) AS incident, max(gis_acres) AS acres
FROM ${fire_history_parse}
WHERE irwin_id IS NOT NULL AND gis_acres IS NOT NULL
GROUP BY city, irwin_id
QUALIFY size_rank <= 10
