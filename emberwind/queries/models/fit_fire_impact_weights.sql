-- Solved in two simple regressions: acres are first freed of what the fire count explains.
WITH examples AS (
    SELECT city, coalesce(incident_count, 0) AS n, coalesce(total_acres, 0) AS area, aqi
    FROM fire_daily JOIN ${daily_aqi_peaks} USING (city, date)
    WHERE date BETWEEN DATE '2020-09-15' AND DATE '2025-09-15'
), freed AS (
    SELECT *, area - n * regr_slope(area, n) OVER (PARTITION BY city) AS own_area FROM examples
), rest AS (
    SELECT *, regr_slope(aqi, own_area) OVER (PARTITION BY city) AS acre_weight FROM freed
), fits AS (
    SELECT city, regr_intercept(aqi - acre_weight * area, n) AS base_aqi,
        regr_slope(aqi - acre_weight * area, n) AS incident_weight, acre_weight
    FROM rest
    WHERE city IN (
        SELECT city FROM examples GROUP BY city
        HAVING count(*) >= 30 AND count(DISTINCT n) > 1 AND count(DISTINCT area) > 1
            AND corr(n, area) ^ 2 <= 0.9999
    )
    GROUP BY city, acre_weight
)
SELECT city, count(*) AS days, base_aqi, incident_weight, acre_weight,
    sqrt(avg((base_aqi + incident_weight * n + acre_weight * area - aqi) ^ 2)) AS rmse
FROM examples LEFT JOIN fits USING (city)
GROUP BY ALL
