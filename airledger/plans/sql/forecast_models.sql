SELECT station_code, item_name, n_rows,
       means[1] AS mean_hour, means[2] AS mean_weekday, means[3] AS mean_month,
       scales[1] AS scale_hour, scales[2] AS scale_weekday, scales[3] AS scale_month, intercept,
       if(abs(coefficients[1]) > 1e-12, coefficients[1], 0) AS coef_hour,
       if(abs(coefficients[2]) > 1e-12, coefficients[2], 0) AS coef_weekday,
       if(abs(coefficients[3]) > 1e-12, coefficients[3], 0) AS coef_month
FROM calendar_fits
WHERE history = 'complete'
