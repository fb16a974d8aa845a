WITH flagged AS (
    SELECT city, date, season, incident_count, total_acres, max_acres, COLUMNS('^most_common_'),
        wildfire_risk_score, aqi, aqi_parameter, aqi_range,
        if(incident_count >= 5, 1, 0) AS high_incident_day,
        if(total_acres >= 100, 1, 0) AS high_wildfire_area_day, if(aqi > 100, 1, 0) AS high_aqi_day,
        if(wildfire_risk_score >= 75 AND aqi > 150, 1, 0) AS extreme_risk_day,
        if(incident_count >= 5 OR total_acres >= 100 OR wildfire_risk_score >= 75, 'High',
            if(incident_count >= 2 OR greatest(total_acres, wildfire_risk_score) >= 50, 'Medium',
                'Low')) AS forecast_impact_tier
    FROM ${forecast_features}
), summary AS (
    SELECT city, count(DISTINCT date) AS forecast_days,
        count(*) FILTER (incident_count >= 5) AS high_incident_days,
        count(*) FILTER (total_acres >= 100) AS high_wildfire_area_days,
        count(*) FILTER (aqi > 100) AS high_aqi_days,
        count(DISTINCT aqi_parameter) AS aqi_parameter_types,
        count(*) AS days_in_aqi_parameter_types,
        max(most_common_incident) AS wildfire_incident_source,
        CASE
            WHEN high_incident_days >= 5 OR high_wildfire_area_days >= 5
                OR max(wildfire_risk_score) >= 75 THEN 'High Impact Area'
            WHEN high_incident_days >= 2 OR high_aqi_days >= 3
                OR max(wildfire_risk_score) >= 50 THEN 'Medium Impact Area'
            ELSE 'Lower Impact Area'
        END AS area_impact_level
    FROM flagged
    GROUP BY city
)
SELECT * FROM flagged JOIN summary USING (city)
