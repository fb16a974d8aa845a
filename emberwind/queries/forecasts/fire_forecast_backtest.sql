SELECT city, measure, count(*) AS days, avg(forecast) AS forecast_mean, avg(actual) AS actual_mean,
    avg(abs(forecast - actual)) AS mae, sqrt(avg((forecast - actual) ^ 2)) AS rmse,
    avg(abs(level - actual)) AS flat_mae
FROM ${past_fire_terms}
GROUP BY city, measure
