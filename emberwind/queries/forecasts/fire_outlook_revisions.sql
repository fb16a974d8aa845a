WITH issues AS (
    SELECT city, date, forecast_generated_at AS issued, coalesce(incident_count, 0) AS n,
        coalesce(total_acres, 0) AS area,
        least(100, 2 * n + if(area > 50, 20, 0) + if(max_acres > 20, 10, 0)) AS risk
    FROM fire_outlook
    WHERE is_forecast AND forecast_generated_at IS NOT NULL
)
SELECT a.city, a.date, a.issued AS forecast_generated_at, b.issued AS previous_generated_at,
    a.n - b.n AS incident_change, a.area - b.area AS acres_change, a.risk AS risk_score,
    b.risk AS previous_risk_score
FROM issues a ASOF JOIN issues b ON a.city = b.city AND a.date = b.date AND a.issued > b.issued
