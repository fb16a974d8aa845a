WITH typed AS (
    SELECT city,
        TRY_CAST(regexp_extract(lat, '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE) AS y,
        TRY_CAST(regexp_extract(lon, '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE) AS x
    FROM locations
)
SELECT city, if(isfinite(y), y, NULL) AS latitude, if(isfinite(x), x, NULL) AS longitude,
    coalesce(abs(y) <= 90 AND abs(x) <= 180, false) AS is_valid
FROM typed
