SELECT item_name, date_trunc('month', day)::DATE AS month_start,
       row_number() OVER (PARTITION BY item_name, month_start
                          ORDER BY round(mean_value, 9) DESC, station_code, day)::INT AS place,
       station_code, day, n_readings, mean_value
FROM daily_station_means
QUALIFY place <= 10
