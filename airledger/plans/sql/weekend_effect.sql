WITH parts AS (
    SELECT station_code, item_name, isodow(day) > 5 AS weekend, count(*) AS n,
           avg(mean_value) AS mean, var_samp(mean_value) / count(*) AS variance
    FROM daily_station_means
    GROUP BY ALL
)
SELECT station_code, item_name, coalesce(a.n, 0) AS weekday_days, a.mean AS weekday_mean,
       coalesce(b.n, 0) AS weekend_days, b.mean AS weekend_mean,
       if(sqrt(a.variance + b.variance) > 1e-9,
          (b.mean - a.mean) / sqrt(a.variance + b.variance), NULL) AS t_value
FROM (SELECT * FROM parts WHERE NOT weekend) a
FULL JOIN (SELECT * FROM parts WHERE weekend) b USING (station_code, item_name)
