SELECT *, count(*) OVER (PARTITION BY date, city) AS merged_rows
FROM aqi_daily
WHERE city IS NOT NULL AND date IS NOT NULL AND aqi IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY date, city
    ORDER BY aqi DESC, aqsid, parameter, site_name, latitude, longitude, distance_km
) = 1
