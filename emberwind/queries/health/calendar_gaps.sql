SELECT table_name, city, date + 1 AS gap_start,
    lead(date) OVER (PARTITION BY table_name, city ORDER BY date) - 1 AS gap_end,
    (gap_end - date)::INT AS missing_days
FROM ${daily_presence}
WHERE usable
QUALIFY missing_days > 0
