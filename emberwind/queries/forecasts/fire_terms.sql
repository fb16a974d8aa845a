WITH series AS (SELECT *, DATE '2025-09-15' AS run FROM ${fire_series})
SELECT * FROM ${seasonal_terms}
