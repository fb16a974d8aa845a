SELECT * EXCLUDE (line_id, agency) FROM ${valid_readings}
