WITH by_days AS (
    SELECT item_name, count(*) AS n_station_days, round(avg(mean_value), 5) AS daily_mean
    FROM daily_station_means
    GROUP BY ALL
), pooled AS (
    SELECT item_name, count(*) AS n_readings, round(avg(value), 5) AS pooled_mean
    FROM valid_readings
    GROUP BY ALL
)
SELECT item_name, n_station_days, n_readings, daily_mean, pooled_mean
FROM by_days JOIN pooled USING (item_name)
