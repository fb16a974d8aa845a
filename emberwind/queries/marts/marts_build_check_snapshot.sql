WITH keyed AS (
    SELECT 'daily_features' AS model, city, date FROM ${daily_features}
    UNION ALL SELECT 'forecast_features', city, date FROM ${forecast_features}
    UNION ALL SELECT 'historical_analytics', city, date FROM ${historical_analytics}
    UNION ALL SELECT 'forecast_analytics', city, date FROM ${forecast_analytics}
    UNION ALL SELECT 'realtime_analytics', city, date FROM ${realtime_analytics}
), counted AS (
    SELECT model, coalesce(sum(n), 0)::BIGINT AS row_count,
        coalesce(sum(n) FILTER (city IS NULL), 0)::BIGINT AS city_not_null,
        coalesce(sum(n) FILTER (date IS NULL), 0)::BIGINT AS date_not_null,
        count(*) FILTER (n > 1) AS city_date_unique
    FROM unnest(['daily_features', 'forecast_features', 'historical_analytics',
        'forecast_analytics', 'realtime_analytics']) models(model)
    LEFT JOIN (SELECT *, count(*) AS n FROM keyed GROUP BY ALL) USING (model)
    GROUP BY model
)
SELECT model, check_name, row_count, failures, failures = 0 AS passed,
    max(failures) OVER () = 0 AS snapshots_taken
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (model, row_count)) INTO NAME check_name VALUE failures)
