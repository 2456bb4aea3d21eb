SELECT station_code, item_name, date_trunc('hour', ts) AS hour_ts,
       count(*) AS n_readings, avg(value) AS mean_value
FROM valid_readings
GROUP BY ALL
