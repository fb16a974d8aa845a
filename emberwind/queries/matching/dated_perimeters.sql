-- Every perimeter with its discovery day and whether its box is valid.
SELECT *,
    epoch_ms(if(discovered_ms BETWEEN -62135596800000 AND 253402300799999,
        nullif(discovered_ms, 0), NULL))::DATE AS fire_date,
    abs(min_lat) <= 90 AND abs(max_lat) <= 90 AND abs(min_lon) <= 180 AND abs(max_lon) <= 180
        AND min_lat <= max_lat AND min_lon <= max_lon AS has_box
FROM fire_perimeters
