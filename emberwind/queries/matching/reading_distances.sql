-- Every valid reading with its distance to each city no more than a degree north or south.
SELECT r.*, c.city,
    2 * 6371 * asin(least(1, sqrt(sin(radians(latitude - lat) / 2) ^ 2
        + cos(radians(lat)) * cos(radians(latitude)) * sin(radians(longitude - lon) / 2) ^ 2)))
        AS distance_km
FROM ${valid_readings} r
JOIN ${valid_cities} c ON latitude BETWEEN lat - 1 AND lat + 1
