WITH week AS (
    SELECT unnest(range(max(ts)::DATE + 1, max(ts)::DATE + 8, INTERVAL 1 HOUR)) AS ts
    FROM complete_values
), days AS (
    SELECT station_code, item_name, ts::DATE AS day,
           avg(greatest(fit_at(ts), 0)) AS mean_forecast,
           max(greatest(fit_at(ts), 0)) AS peak_forecast
    FROM calendar_fits, week
    WHERE history = 'complete'
    GROUP BY 1, 2, 3
)
SELECT days.*, CASE WHEN good + normal + bad IS NULL THEN NULL
                    WHEN mean_forecast <= good + 1e-9 THEN 'Good'
                    WHEN mean_forecast <= normal + 1e-9 THEN 'Normal'
                    WHEN mean_forecast <= bad + 1e-9 THEN 'Bad' ELSE 'Very bad' END AS band
FROM days LEFT JOIN pollutant_lookup USING (item_name)
