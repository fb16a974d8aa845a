-- The forecast mart from the one issue named by the relation `issue` (turn, issued).
WITH fires_of_issue AS (FROM fire_outlook SEMI JOIN issue ON forecast_generated_at = issued),
air_of_issue AS (FROM aqi_outlook SEMI JOIN issue ON forecast_generated_at = issued)
SELECT *, (SELECT turn FROM issue) AS turn FROM (
    WITH fire_outlook AS (FROM fires_of_issue), aqi_outlook AS (FROM air_of_issue)
    SELECT * FROM ${forecast_analytics}
)
