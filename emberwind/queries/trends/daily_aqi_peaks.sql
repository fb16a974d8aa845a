SELECT city, date, max(aqi) AS aqi
FROM aqi_daily
WHERE aqi >= 0 AND city IS NOT NULL AND date IS NOT NULL
GROUP BY city, date
