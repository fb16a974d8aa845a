SELECT perimeter_id, city, irwin_id, incident, acres, fire_date,
    min_lon >= lon - 1 AND max_lon <= lon + 1 AND min_lat >= lat - 1 AND max_lat <= lat + 1
        AS is_inside
FROM ${dated_perimeters}
JOIN ${valid_cities}
    ON min_lon <= lon + 1 AND max_lon >= lon - 1 AND min_lat <= lat + 1 AND max_lat >= lat - 1
WHERE has_box
