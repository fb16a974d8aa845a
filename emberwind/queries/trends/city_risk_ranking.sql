WITH filled AS (
    SELECT year(date)::INT AS year, city, coalesce(incident_count, 0) AS n,
        coalesce(total_acres, 0) AS area, n >= 5 OR area >= 100 AS high
    FROM fire_daily
    WHERE date <= DATE '2025-09-15'
), totals AS (
    SELECT year, city, count(*) FILTER (high) AS high_days,
        count(*) FILTER (NOT high AND (n >= 2 OR area >= 50)) AS medium_days,
        sum(n)::BIGINT AS incidents, sum(area) AS acres
    FROM filled
    GROUP BY year, city
), ranked AS (
    SELECT *, rank() OVER (
        PARTITION BY year ORDER BY high_days DESC, medium_days DESC, incidents DESC
    ) AS risk_rank
    FROM totals
)
SELECT r.*, p.risk_rank - r.risk_rank AS rank_change
FROM ranked r LEFT JOIN ranked p ON p.city = r.city AND p.year = r.year - 1
