WITH commonest AS (
    SELECT city, month(date) AS month,
        mode(most_common_incident ORDER BY most_common_incident) AS most_common_incident,
        mode(most_common_agency ORDER BY most_common_agency) AS most_common_agency,
        mode(most_common_source ORDER BY most_common_source) AS most_common_source
    FROM fire_daily
    WHERE date >= DATE '2021-09-16'
    GROUP BY GROUPING SETS ((city, month(date)), (city))
)
SELECT g.*, c.* EXCLUDE (city, month)
FROM (SELECT DISTINCT city, unnest(range(1, 13))::INT AS month FROM commonest) g
JOIN commonest c ON c.city = g.city AND coalesce(c.month, g.month) = g.month
QUALIFY row_number() OVER (PARTITION BY g.city, g.month ORDER BY c.month NULLS LAST) = 1
