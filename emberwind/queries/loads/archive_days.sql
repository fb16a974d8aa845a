SELECT * FROM ${weather_response_parse}
WHERE feed = 'archive' AND date BETWEEN DATE '2020-09-16' AND DATE '2025-09-14'
