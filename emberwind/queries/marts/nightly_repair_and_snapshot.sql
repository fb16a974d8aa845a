WITH new_weather AS ${weather_daily_upsert},
new_aqi AS ${aqi_daily_append},
new_fires AS ${fire_daily_upsert},
repaired_aqi AS (
    WITH aqi_daily AS (FROM new_aqi)
    SELECT * EXCLUDE (merged_rows) FROM ${aqi_daily_dedup}
), repaired_weather AS (
    SELECT * FROM new_weather
    QUALIFY row_number() OVER (PARTITION BY city, date ORDER BY latitude DESC, longitude DESC) = 1
)
SELECT *, date::TIMESTAMP AS valid_from, NULL::TIMESTAMP AS valid_to FROM (
    WITH weather_daily AS (FROM repaired_weather), aqi_daily AS (FROM repaired_aqi),
        fire_daily AS (FROM new_fires),
        fire_outlook AS ${fire_forecast},
        aqi_outlook AS ${aqi_forecast_with_pollutant}
    SELECT 'historical_analytics' AS mart, city, date, temp_max, avg_aqi AS aqi,
        aqi_parameter AS parameter, incident_count, total_acres, wildfire_risk_score,
        daily_impact_tier AS impact_tier, cumulative_incidents
    FROM ${historical_analytics}
    UNION ALL
    SELECT 'realtime_analytics', city, date, temp_max, avg_aqi, parameter, incident_count,
        total_acres, wildfire_risk_score, NULL, NULL
    FROM ${realtime_analytics}
    UNION ALL
    SELECT 'forecast_analytics', city, date, NULL, aqi, aqi_parameter, incident_count,
        total_acres, wildfire_risk_score, forecast_impact_tier, NULL
    FROM ${forecast_analytics}
)
