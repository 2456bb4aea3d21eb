WITH compared AS (
    SELECT a.station_code, b.station_code AS other_station, count(*) AS n_days,
           corr(a.mean_value, b.mean_value) AS correlation
    FROM daily_station_means a JOIN daily_station_means b USING (item_name, day)
    WHERE item_name = 'PM2.5' AND a.station_code != b.station_code
    GROUP BY 1, 2
    HAVING count(*) >= 5
       AND max(a.mean_value) - min(a.mean_value) > 1e-9
       AND max(b.mean_value) - min(b.mean_value) > 1e-9
)
SELECT station_code,
       row_number() OVER (PARTITION BY station_code
                          ORDER BY round(correlation, 9) DESC, other_station)::INT AS place,
       other_station, n_days, correlation
FROM compared
QUALIFY place <= 3
