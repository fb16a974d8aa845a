SELECT city, forecast_generated_at, ((date - forecast_generated_at + 6) // 7)::INT AS lead_week,
    count(*) AS days, avg(f.aqi) AS forecast_mean, avg(a.aqi) AS actual_mean,
    avg(abs(f.aqi - a.aqi)) AS mae,
    count(*) FILTER ((f.aqi > 50) = (a.aqi > 50) AND (f.aqi > 100) = (a.aqi > 100)) AS range_hits,
    count(*) FILTER (a.aqi > 100 AND f.aqi <= 100) AS missed_high_days,
    count(*) FILTER (f.aqi > 100 AND a.aqi <= 100) AS false_alarms
FROM aqi_outlook f JOIN ${daily_aqi_peaks} a USING (city, date)
WHERE is_forecast AND f.aqi IS NOT NULL AND forecast_generated_at < date
GROUP BY ALL
