WITH loads AS (
    (WITH history AS ${historical_analytics}
        SELECT *, TIMESTAMP '2025-09-14 04:20:00' AS updated_at FROM ${worst_history_rows})
    UNION ALL
    (WITH history AS ${historical_mart_refresh}
        SELECT *, TIMESTAMP '2025-09-15 04:20:00' AS updated_at FROM ${worst_history_rows})
), listed AS (
    SELECT *, updated_at = TIMESTAMP '2025-09-14 04:20:00' AS is_first,
        [temp_max, temp_mean, temp_min, wind_speed_10m_max, uv_index_max, precipitation_sum,
            comfort_score, avg_aqi, days_in_aqi_parameter_type, incident_count, total_acres,
            avg_acres, max_acres, wildfire_risk_score, area_incident_impact_score, abnormal_day_uv,
            abnormal_day_temp_max, abnormal_day_wind, heat_wave_day, high_wind_day, high_uv_day,
            high_incident_day, high_wildfire_area_day, cumulative_incidents,
            cumulative_wildfire_area] AS numbers,
        [weather_type, weather_code, aqi_parameter, aqi_label, site_name, most_common_incident,
            most_common_agency, most_common_source, daily_impact_tier,
            cumulative_high_impact_area] AS texts
    FROM loads
), unchanged AS (
    SELECT city, date, true AS is_unchanged
    FROM listed earlier JOIN listed later USING (city, date)
    WHERE earlier.is_first AND NOT later.is_first
        AND earlier.texts IS NOT DISTINCT FROM later.texts
        AND list_bool_and(list_transform(list_zip(earlier.numbers, later.numbers),
            lambda pair: coalesce(abs(pair[1] - pair[2]) <= 1e-6,
                pair[1] IS NOT DISTINCT FROM pair[2])))
)
SELECT * EXCLUDE (updated_at, is_first, numbers, texts, is_unchanged),
    md5(concat_ws(chr(31), city, date, updated_at, updated_at)) AS scd_id,
    updated_at, updated_at AS valid_from,
    if(is_first AND is_unchanged IS NULL, TIMESTAMP '2025-09-15 04:20:00', NULL) AS valid_to
FROM listed LEFT JOIN unchanged USING (city, date)
WHERE is_first OR is_unchanged IS NULL
