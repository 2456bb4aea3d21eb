SELECT station_code, item_name, month_start, n_rows AS n_train, count(*) AS n_test,
       avg(abs(greatest(fit_at(ts), 0) - value)) AS mae,
       sqrt(avg((greatest(fit_at(ts), 0) - value) ** 2)) AS rmse,
       avg(abs(intercept - value)) AS baseline_mae
FROM complete_values JOIN calendar_fits USING (station_code, item_name)
WHERE cutoff = month_start
GROUP BY 1, 2, 3, 4
