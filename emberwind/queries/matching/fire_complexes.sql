WITH RECURSIVE p AS MATERIALIZED ${dated_perimeters},
links AS MATERIALIZED (
    SELECT a.perimeter_id AS one, b.perimeter_id AS other FROM p a JOIN p b USING (irwin_id)
    UNION ALL
    SELECT a.perimeter_id, b.perimeter_id
    FROM p a JOIN p b ON a.min_lon <= b.max_lon AND b.min_lon <= a.max_lon
    WHERE a.has_box AND b.has_box AND a.min_lat <= b.max_lat AND b.min_lat <= a.max_lat
        AND abs(a.fire_date - b.fire_date) <= 14
),
reach(origin, perimeter_id) AS (
    SELECT perimeter_id, perimeter_id FROM p
    UNION
    SELECT origin, other FROM reach JOIN links ON one = perimeter_id WHERE other > origin
)
SELECT perimeter_id, complex_id, count(*) OVER whole AS perimeters,
    count(DISTINCT irwin_id) OVER whole AS fires, min(fire_date) OVER whole AS first_date,
    max(acres) OVER whole AS max_acres
FROM p JOIN (SELECT perimeter_id, min(origin) AS complex_id FROM reach GROUP BY ALL)
    USING (perimeter_id)
WINDOW whole AS (PARTITION BY complex_id)
