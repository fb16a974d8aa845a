SELECT * FROM ${daily_features} WHERE date <= DATE '2025-09-15' QUALIFY date = max(date) OVER ()
