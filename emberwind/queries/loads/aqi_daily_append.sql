SELECT * FROM aqi_daily
UNION ALL BY NAME
SELECT date, city, parameter, aqi FROM ${stream_aqi_append}
