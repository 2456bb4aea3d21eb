WITH dated AS (
    SELECT *, year(ts)::INT AS year, month(ts)::INT AS month,
           station_code || ' ' || ts::DATE AS station_day
    FROM valid_readings
)
SELECT item_name, station_code, year, month, count(*) AS n_readings,
       count(DISTINCT station_day) AS n_station_days,
       avg(value) AS mean_value, max(value) AS max_value
FROM dated
GROUP BY item_name, ROLLUP (station_code), ROLLUP (year, month)
