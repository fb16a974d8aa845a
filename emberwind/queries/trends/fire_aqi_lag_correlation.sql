SELECT f.city, lag_days, count(*) AS pairs,
    if(count(DISTINCT aqi) > 1 AND count(DISTINCT incident_count) > 1,
        corr(incident_count, aqi), NULL) AS incident_corr,
    if(count(DISTINCT aqi) > 1 AND count(DISTINCT total_acres) > 1,
        corr(total_acres, aqi), NULL) AS acres_corr
FROM (SELECT *, unnest(range(8))::INT AS lag_days FROM fire_daily) f
JOIN ${daily_aqi_peaks} a ON a.city = f.city AND a.date = f.date + lag_days
WHERE incident_count + total_acres IS NOT NULL
GROUP BY f.city, lag_days
