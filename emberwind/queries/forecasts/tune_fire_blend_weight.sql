WITH trials AS (
    SELECT weight_percent, weight_percent / 100 AS w,
        w * coalesce(prev_year_mean, usual) + (1 - w) * usual AS tried,
        greatest(0, scale * (coalesce(day_mean, tried) + day_share * tried) / 2) - actual AS miss
    FROM (SELECT *, unnest(range(0, 101, 5))::INT AS weight_percent FROM ${past_fire_terms})
    WHERE measure = 'incident_count'
), scores AS MATERIALIZED (
    SELECT weight_percent, count(*) AS pairs, avg(abs(miss)) AS mae, sqrt(avg(miss ^ 2)) AS rmse
    FROM trials
    GROUP BY weight_percent
)
SELECT *, weight_percent = (
    SELECT min(weight_percent) FROM scores WHERE rmse <= (SELECT min(rmse) FROM scores) + 1e-9
) AS is_best
FROM scores
