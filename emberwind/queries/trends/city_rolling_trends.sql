SELECT city, date, aqi, avg(aqi) OVER short AS aqi_mean_7d, avg(aqi) OVER long AS aqi_mean_30d,
    (sum(coalesce(incident_count, 0)) OVER short)::BIGINT AS incidents_7d,
    (sum(coalesce(incident_count, 0)) OVER long)::BIGINT AS incidents_30d,
    sum(coalesce(total_acres, 0)) OVER short AS acres_7d,
    sum(coalesce(total_acres, 0)) OVER long AS acres_30d
FROM ${daily_aqi_peaks} FULL JOIN fire_daily USING (city, date)
WINDOW short AS (PARTITION BY city ORDER BY date RANGE INTERVAL 6 DAY PRECEDING),
    long AS (PARTITION BY city ORDER BY date RANGE INTERVAL 29 DAY PRECEDING)
