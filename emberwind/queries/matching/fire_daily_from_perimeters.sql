WITH fires AS (
    SELECT j.city, j.fire_date AS date, p.*
    FROM ${fire_envelope_join} j JOIN fire_perimeters p USING (perimeter_id)
    WHERE j.fire_date IS NOT NULL
    UNION ALL BY NAME
    SELECT city, unnest([DATE '2025-09-14', DATE '2025-09-15']) AS date FROM ${valid_cities}
)
SELECT * FROM ${refreshed_fire_days}
