WITH RECURSIVE bad AS MATERIALIZED (
    SELECT city, date, lat, lon, max(aqi) AS aqi, row_number() OVER (ORDER BY date, city) AS id
    FROM aqi_daily JOIN ${valid_cities} USING (city)
    WHERE aqi > 100 AND date IS NOT NULL
    GROUP BY city, date, lat, lon
),
links AS MATERIALIZED (
    SELECT a.id AS one, b.id AS other
    FROM bad a JOIN bad b ON b.date BETWEEN a.date - 1 AND a.date + 1
    WHERE 2 * 6371 * asin(least(1, sqrt(sin(radians(a.lat - b.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lon - b.lon) / 2) ^ 2))) <= 60
),
reach(origin, id) AS (
    SELECT id, id FROM bad
    UNION
    SELECT origin, other FROM reach JOIN links ON one = id WHERE other > origin
)
SELECT min(date) AS start_date, arg_min(city, id) AS first_city, max(date) AS end_date,
    count(*) AS city_days, count(DISTINCT city) AS cities, max(aqi) AS peak_aqi
FROM bad JOIN (SELECT id, min(origin) AS episode FROM reach GROUP BY id) USING (id)
GROUP BY episode
