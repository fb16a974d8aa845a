SELECT city, year(date)::INT AS year, count(*) AS days,
    count(*) FILTER (aqi <= 50) AS good_days,
    count(*) FILTER (aqi > 50 AND aqi <= 100) AS moderate_days,
    count(*) FILTER (aqi > 100 AND aqi <= 150) AS sensitive_days,
    count(*) FILTER (aqi > 150 AND aqi <= 200) AS unhealthy_days,
    count(*) FILTER (aqi > 200 AND aqi <= 300) AS very_unhealthy_days,
    count(*) FILTER (aqi > 300) AS hazardous_days,
    max(aqi) AS worst_aqi, first(date ORDER BY aqi DESC, date) AS worst_date
FROM ${daily_aqi_peaks}
GROUP BY ALL
