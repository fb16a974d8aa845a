SELECT * FROM fire_outlook
UNION ALL BY NAME
SELECT *, false AS is_forecast, 0 AS horizon_day FROM fire_daily
