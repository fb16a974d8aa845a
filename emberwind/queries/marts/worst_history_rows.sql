-- Each city-day of the relation `history` once.
SELECT * FROM history
QUALIFY row_number() OVER (
    PARTITION BY city, date
    ORDER BY avg_aqi DESC, aqi_parameter, site_name, days_in_aqi_parameter_type DESC
) = 1
