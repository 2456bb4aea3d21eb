SELECT station_code, item_name, ts, value, date_trunc('month', ts)::DATE AS month_start
FROM pollutant_values
QUALIFY count(value) OVER (PARTITION BY measurement_seq) = 6
