SELECT DISTINCT city, measure, month::INT AS month, coalesce(days, 0) AS days, level, month_mean,
    prev_year_mean, blend
FROM ${fire_terms}
