WITH monthly AS (
    SELECT station_code, item_name, date_trunc('month', day)::DATE AS month_start,
           count(*) AS n_days, avg(mean_value) AS mean_value
    FROM daily_station_means
    GROUP BY 1, 2, 3
)
SELECT now.*, past.mean_value AS previous_mean,
       if(past.mean_value > 1e-9, now.mean_value / past.mean_value, NULL) AS ratio
FROM monthly now
LEFT JOIN monthly past
    ON past.station_code = now.station_code AND past.item_name = now.item_name
   AND past.month_start = now.month_start - INTERVAL 12 MONTH
