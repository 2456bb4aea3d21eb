SELECT item_name, status, count(*) AS n_rows, count(*) - count(value) AS n_missing,
       count(*) FILTER (value < 0) AS n_negative,
       avg(value) AS mean_value, median(value) AS median_value
FROM pollutant_values LEFT JOIN first_statuses USING (station_code, ts, item_code)
GROUP BY ALL
