WITH polled AS ${stream_fire_daily}
SELECT * FROM fire_daily ANTI JOIN polled USING (date, city)
UNION ALL
SELECT * FROM polled
