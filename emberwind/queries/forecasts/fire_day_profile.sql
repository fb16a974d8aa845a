WITH past AS (
    SELECT *, avg(value) OVER (PARTITION BY city, measure, month(date)) AS own_month,
        dayofyear(date)::INT AS day_of_year,
        count(*) OVER (PARTITION BY city, measure, dayofyear(date)) AS days,
        if(own_month > 1e-9, value / own_month, 1) AS ratio
    FROM ${fire_series}
    WHERE date BETWEEN DATE '2021-09-16' AND DATE '2025-09-15'
)
PIVOT past ON measure IN ('incident_count', 'total_acres', 'avg_acres', 'max_acres')
USING avg(value) AS mean, avg(ratio) AS relative
GROUP BY city, day_of_year, days
