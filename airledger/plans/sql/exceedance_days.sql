WITH judged AS (
    SELECT *, year(day)::INT AS year,
           mean_value - normal > 1e-9 AS over_normal, mean_value - bad > 1e-9 AS over_bad
    FROM daily_station_means JOIN pollutant_lookup USING (item_name)
), streak_days AS (
    SELECT station_code, item_name, year,
           day - row_number() OVER (PARTITION BY station_code, item_name ORDER BY day)::INT
               AS streak
    FROM judged
    WHERE over_normal
), longest AS (
    SELECT DISTINCT station_code, item_name, year,
           max(count(*)) OVER (PARTITION BY station_code, item_name, year) AS streak_length
    FROM streak_days
    GROUP BY station_code, item_name, year, streak
)
SELECT station_code, item_name, year, count(*) AS n_days,
       count(*) FILTER (over_normal) AS n_over_normal, count(*) FILTER (over_bad) AS n_over_bad,
       coalesce(max(streak_length), 0) AS longest_streak,
       list(mean_value ORDER BY mean_value)[(98 * count(*) + 99) // 100] AS p98_daily_mean
FROM judged LEFT JOIN longest USING (station_code, item_name, year)
GROUP BY 1, 2, 3
