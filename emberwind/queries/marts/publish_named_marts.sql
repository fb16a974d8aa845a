WITH new_fires AS ${fire_daily_upsert}
SELECT 'before' AS stage, * FROM ${published_census}
UNION ALL
(WITH fire_daily AS (FROM new_fires) SELECT 'after', * FROM ${published_census})
