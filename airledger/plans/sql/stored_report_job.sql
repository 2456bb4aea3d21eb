WITH settings AS (
    SELECT DISTINCT read_code(station_code) AS station, item_name
    FROM forecast_requests SEMI JOIN six_pollutants USING (item_name)
), days AS (
    SELECT item_name, avg(mean_value) AS daily_mean FROM daily_station_means GROUP BY 1
), seasons AS (
    SELECT station_code AS station, item_name, map(list(season), list(mean_value)) AS means
    FROM seasonal_station_means
    GROUP BY 1, 2
), hours AS (
    SELECT item_name, hour FROM hourly_variability WHERE most_variable
), bands AS (
    SELECT item_name, map(list(band), list(n_readings)) AS counts
    FROM quality_band_counts
    GROUP BY 1
)
SELECT station AS station_code, item_name, coalesce(daily_mean, 0) AS q1,
       if(means IS NULL, 0, means['1']) AS q2_1, if(means IS NULL, 0, means['2']) AS q2_2,
       if(means IS NULL, 0, means['3']) AS q2_3, if(means IS NULL, 0, means['4']) AS q2_4,
       coalesce(hour, 0) AS q3,
       (SELECT station_code FROM station_fault_ranking WHERE abnormal_rank = 1) AS q4,
       (SELECT station_code FROM station_fault_ranking WHERE not_normal_rank = 1) AS q5,
       counts['Good'] AS q6_good, counts['Normal'] AS q6_normal, counts['Bad'] AS q6_bad,
       counts['Very bad'] AS q6_very_bad
FROM settings
LEFT JOIN seasons USING (station, item_name)
LEFT JOIN days USING (item_name)
LEFT JOIN hours USING (item_name)
LEFT JOIN bands USING (item_name)
WHERE station IS NOT NULL
