WITH co AS (
    SELECT season, round(mean_value, 5) AS mean
    FROM seasonal_station_means
    WHERE station_code = 209 AND item_name = 'CO'
), dust AS (
    SELECT band, n_readings FROM quality_band_counts WHERE item_name = 'PM2.5'
)
SELECT
    coalesce((SELECT daily_mean FROM mean_of_daily_means WHERE item_name = 'SO2'), 0) AS q1,
    (SELECT if(count(*) = 0, 0, max(mean) FILTER (season = '1')) FROM co) AS q2_1,
    (SELECT if(count(*) = 0, 0, max(mean) FILTER (season = '2')) FROM co) AS q2_2,
    (SELECT if(count(*) = 0, 0, max(mean) FILTER (season = '3')) FROM co) AS q2_3,
    (SELECT if(count(*) = 0, 0, max(mean) FILTER (season = '4')) FROM co) AS q2_4,
    coalesce((SELECT hour FROM hourly_variability WHERE item_name = 'O3' AND most_variable), 0)
        AS q3,
    (SELECT station_code FROM station_fault_ranking WHERE abnormal_rank = 1) AS q4,
    (SELECT station_code FROM station_fault_ranking WHERE not_normal_rank = 1) AS q5,
    (SELECT n_readings FROM dust WHERE band = 'Good') AS q6_good,
    (SELECT n_readings FROM dust WHERE band = 'Normal') AS q6_normal,
    (SELECT n_readings FROM dust WHERE band = 'Bad') AS q6_bad,
    (SELECT n_readings FROM dust WHERE band = 'Very bad') AS q6_very_bad
