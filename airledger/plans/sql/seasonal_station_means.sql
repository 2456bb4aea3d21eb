SELECT station_code, item_name,
       CASE WHEN month(ts) IN (12, 1, 2) THEN '1' WHEN month(ts) <= 5 THEN '2'
            WHEN month(ts) <= 8 THEN '3' ELSE '4' END AS season,
       count(*) AS n_readings, avg(value) AS mean_value
FROM valid_readings
GROUP BY ALL
