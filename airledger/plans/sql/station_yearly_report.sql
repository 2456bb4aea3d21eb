WITH station_years AS (
    SELECT station_code, year(ts)::INT AS year FROM clean_measurements
    UNION
    SELECT station_code, year(ts)::INT FROM clean_instrument_log
), so2 AS (
    SELECT station_code, year(day) AS year, avg(mean_value) AS so2_daily_mean
    FROM daily_station_means
    WHERE item_name = 'SO2'
    GROUP BY ALL
), co AS (
    SELECT station_code, year(ts) AS year,
           avg(value) FILTER (month(ts) IN (12, 1, 2)) AS co_winter,
           avg(value) FILTER (month(ts) IN (3, 4, 5)) AS co_spring,
           avg(value) FILTER (month(ts) IN (6, 7, 8)) AS co_summer,
           avg(value) FILTER (month(ts) IN (9, 10, 11)) AS co_autumn
    FROM valid_readings
    WHERE item_name = 'CO'
    GROUP BY ALL
), o3_hours AS (
    SELECT station_code, year(ts) AS year, hour(ts) AS hour, round(stddev_samp(value), 9) AS spread
    FROM valid_readings
    WHERE item_name = 'O3'
    GROUP BY ALL
), o3 AS (
    SELECT station_code, year, first(hour ORDER BY spread DESC, hour)::INT AS o3_variable_hour
    FROM o3_hours
    WHERE spread IS NOT NULL
    GROUP BY ALL
), faults AS (
    SELECT station_code, year(ts) AS year,
           count(*) FILTER (status = 9) AS abnormal, count(*) FILTER (status != 0) AS not_normal
    FROM clean_instrument_log
    GROUP BY ALL
), dust AS (
    SELECT station_code, year(ts) AS year,
           count(*) FILTER (value <= good) AS n_good,
           count(*) FILTER (good < value AND value <= normal) AS n_normal,
           count(*) FILTER (normal < value AND value <= bad) AS n_bad,
           count(*) FILTER (value > bad) AS n_very_bad
    FROM valid_readings JOIN pollutant_lookup USING (item_name)
    WHERE item_name = 'PM2.5'
    GROUP BY ALL
)
SELECT station_code, year, so2_daily_mean, co_winter, co_spring, co_summer, co_autumn,
       o3_variable_hour,
       coalesce(abnormal, 0) AS n_abnormal, coalesce(not_normal, 0) AS n_not_normal,
       coalesce(n_good, 0) AS pm25_good, coalesce(n_normal, 0) AS pm25_normal,
       coalesce(n_bad, 0) AS pm25_bad, coalesce(n_very_bad, 0) AS pm25_very_bad
FROM station_years
LEFT JOIN so2 USING (station_code, year)
LEFT JOIN co USING (station_code, year)
LEFT JOIN o3 USING (station_code, year)
LEFT JOIN faults USING (station_code, year)
LEFT JOIN dust USING (station_code, year)
