-- The fire forecast of a year ago beside what happened.
WITH series AS (SELECT *, DATE '2024-09-15' AS run FROM ${fire_series})
SELECT t.*, series.value AS actual FROM ${seasonal_terms} t JOIN series USING (city, measure, date)
