SELECT table_name, city, date, count(*) AS row_count, count(DISTINCT content) AS distinct_rows
FROM ${stored_rows}
GROUP BY ALL
HAVING count(*) > 1
