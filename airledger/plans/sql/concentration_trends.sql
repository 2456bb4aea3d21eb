WITH anomalies AS (
    SELECT station_code, item_name, month(month_start) AS month,
           year(month_start) - avg(year(month_start)) OVER like_months AS x,
           mean_value - avg(mean_value) OVER like_months AS y
    FROM year_over_year_change
    WINDOW like_months AS (PARTITION BY station_code, item_name, month(month_start))
    QUALIFY count(*) OVER like_months > 1
), fitted AS (
    SELECT *, regr_slope(y, x) OVER (PARTITION BY station_code, item_name) AS slope FROM anomalies
)
SELECT station_code, item_name, count(*) AS n_months, any_value(slope) AS change_per_year,
       sqrt(sum((y - slope * x) ** 2) / nullif(count(*) - count(DISTINCT month) - 1, 0)
            / sum(x * x)) AS standard_error
FROM fitted
GROUP BY station_code, item_name
