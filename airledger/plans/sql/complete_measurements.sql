SELECT * EXCLUDE (remark),
       hour(ts)::INT AS hour, (isodow(ts) - 1)::INT AS weekday, month(ts)::INT AS month
FROM clean_measurements
WHERE list_count([so2, no2, o3, co, pm10, pm25]) = 6
