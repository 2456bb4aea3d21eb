SELECT station_code, item_name, ts::DATE AS day, count(*) AS n_readings, avg(value) AS mean_actual,
       avg(greatest(fit_at(ts), 0)) AS mean_forecast,
       avg(abs(greatest(fit_at(ts), 0) - value)) AS mae
FROM complete_values JOIN calendar_fits USING (station_code, item_name)
WHERE cutoff = '2023-01-01' AND ts >= cutoff
GROUP BY 1, 2, 3
