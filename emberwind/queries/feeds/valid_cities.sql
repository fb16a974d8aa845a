SELECT city, latitude AS lat, longitude AS lon FROM ${location_load} WHERE is_valid
