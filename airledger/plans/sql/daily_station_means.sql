SELECT station_code, item_name, ts::DATE AS day, count(*) AS n_readings,
       avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM valid_readings
GROUP BY ALL
