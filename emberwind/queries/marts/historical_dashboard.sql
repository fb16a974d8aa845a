WITH history AS ${historical_analytics},
counted AS (
    SELECT days.* REPLACE (scope AS city), period
    FROM ${worst_history_rows} days,
        unnest([strftime(date, '%Y-%m'), strftime(date, '%Y'), 'all']) periods(period),
        unnest([city, NULL]) scopes(scope)
), measures AS (
    SELECT city, period, avg(COLUMNS(['temp_mean', 'comfort_score', 'avg_aqi'])),
        max(wildfire_risk_score)::DOUBLE AS wildfire_risk_score,
        sum(COLUMNS(['incident_count', 'total_acres', 'heat_wave_day', 'high_wind_day',
            'high_uv_day', 'high_incident_day', 'high_wildfire_area_day']))::DOUBLE
    FROM counted
    GROUP BY city, period
)
SELECT 'historical' AS dashboard, 'measures' AS panel, city, period, 'all' AS category,
    metric, value
FROM measures UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (city, period))))
UNION ALL
SELECT 'historical', panel, city, period, category, 'days', count(*)
FROM counted UNPIVOT INCLUDE NULLS (
    category FOR panel IN (season, weather_type, aqi_label, aqi_parameter, daily_impact_tier)
)
GROUP BY ALL
