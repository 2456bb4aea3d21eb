SELECT station_code, item_name, day, n_readings, mean_value FROM daily_station_means
