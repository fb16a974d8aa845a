WITH filled AS (
    SELECT *, coalesce(incident_count, 0) AS n, coalesce(total_acres, 0) AS area,
        row_number() OVER (ORDER BY date, site_name, parameter, latitude, longitude) AS place
    FROM ${daily_features}
)
SELECT city, date, year, month, season, COLUMNS('^temp_'), wind_speed_10m_max, uv_index_max,
    precipitation_sum, weather_type, weather_code, comfort_score, avg_aqi,
    parameter AS aqi_parameter,
    row_number() OVER (PARTITION BY city, parameter ORDER BY place) AS days_in_aqi_parameter_type,
    aqi_label, site_name, COLUMNS('^incident_count|_acres$|^most_common_'), wildfire_risk_score,
    least(100, 2 * n + least(50, area / 10)) AS area_incident_impact_score,
    if(uv_index_max >= 6, 1, 0) AS abnormal_day_uv,
    if(temp_max >= 32, 1, 0) AS abnormal_day_temp_max,
    if(wind_speed_10m_max >= 30, 1, 0) AS abnormal_day_wind,
    if(temp_max >= 35, 1, 0) AS heat_wave_day,
    if(wind_speed_10m_max >= 40, 1, 0) AS high_wind_day,
    if(uv_index_max >= 8, 1, 0) AS high_uv_day,
    (n >= 5)::INT AS high_incident_day, (area >= 100)::INT AS high_wildfire_area_day,
    (sum(n) OVER so_far)::BIGINT AS cumulative_incidents,
    sum(area) OVER so_far AS cumulative_wildfire_area,
    if(n >= 5 OR area >= 100, 'High', if(n >= 2 OR area >= 50, 'Medium', 'Lower'))
        AS daily_impact_tier,
    CASE
        WHEN cumulative_incidents >= 100 OR cumulative_wildfire_area >= 5000 THEN 'High Impact'
        WHEN cumulative_incidents >= 50 OR cumulative_wildfire_area >= 2000 THEN 'Medium Impact'
        ELSE 'Lower Impact'
    END AS cumulative_high_impact_area
FROM filled
WINDOW so_far AS (PARTITION BY city ORDER BY place)
