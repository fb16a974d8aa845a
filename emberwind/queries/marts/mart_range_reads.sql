SELECT range_name, mart.*
FROM ${historical_analytics} AS mart
JOIN (
    VALUES ('day', DATE '2025-09-14', DATE '2025-09-14'),
        ('week', DATE '2025-09-08', DATE '2025-09-14'),
        ('winter', DATE '2024-12-01', DATE '2025-02-28'),
        ('year', DATE '2024-09-15', DATE '2025-09-14')
) AS ranges (range_name, first_day, last_day) ON date BETWEEN first_day AND last_day
