-- The seasonal forecast of the relation `series` (city, measure, date, value, run), step by step.
WITH past AS (
    SELECT *, month(date) AS month, dayofyear(date) AS day_of_year,
        avg(value) OVER (PARTITION BY city, measure, month(date)) AS own_month
    FROM series
    WHERE date BETWEEN run - 1460 AND run
), levels AS (
    SELECT city, measure, run, avg(value) AS level,
        coalesce(avg(value) FILTER (run - date < 90), 0) AS current_mean,
        coalesce(avg(value) FILTER ((run - INTERVAL 1 YEAR)::DATE - date BETWEEN 0 AND 89), 0)
            AS previous_mean
    FROM past
    GROUP BY city, measure, run
), by_month AS (
    SELECT city, measure, month, count(*) AS days, avg(value) AS month_mean,
        avg(value) FILTER (year(date) = year(run) - 1) AS prev_year_mean
    FROM past
    GROUP BY ALL
), by_day AS (
    SELECT city, measure, day_of_year, avg(value) AS day_mean,
        avg(if(own_month > 1e-9, value / own_month, 1)) AS ratio
    FROM past
    GROUP BY ALL
), ahead AS (
    SELECT *, run + horizon_day AS date, month(date) AS month, dayofyear(date) AS day_of_year
    FROM (SELECT *, unnest(range(1, 366))::INT AS horizon_day FROM levels)
)
SELECT *,
    if(previous_mean > 1e-6, least(greatest(current_mean / previous_mean, 0.5), 1.5),
        if(current_mean > 0, 1.15, 1)) AS scale,
    least(greatest(coalesce(ratio, 1), 0.25), 4) AS day_share,
    coalesce(month_mean, level) AS usual,
    0.55 * coalesce(prev_year_mean, usual) + 0.45 * usual AS blend,
    greatest(0, scale * (coalesce(day_mean, blend) + day_share * blend) / 2) AS unrounded,
    round_even(round(unrounded * 1e9) / 1e6, 0) / 1e3 AS forecast
FROM ahead
LEFT JOIN by_month USING (city, measure, month)
LEFT JOIN by_day USING (city, measure, day_of_year)
