WITH series AS (
    SELECT city, trim(parameter, E' \t\r\n') AS measure, date, max(aqi) AS value,
        DATE '2025-09-15' AS run
    FROM aqi_daily
    WHERE aqi >= 0 AND city IS NOT NULL AND parameter IS NOT NULL
    GROUP BY ALL
)
SELECT city, measure AS parameter, date, horizon_day, forecast AS aqi FROM ${seasonal_terms}
