WITH spans AS (
    SELECT station_code, item_name,
           unnest(generate_series(date_trunc('month', min(ts)), max(ts), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM pollutant_values
    GROUP BY 1, 2
), reported AS (
    SELECT station_code, item_name, date_trunc('month', ts)::DATE AS month_start,
           count(DISTINCT date_trunc('hour', ts)) AS n_reported
    FROM pollutant_values
    WHERE value IS NOT NULL
    GROUP BY ALL
), vouched AS (
    SELECT station_code, item_name, date_trunc('month', hour_ts)::DATE AS month_start,
           count(*) AS n_valid
    FROM hourly_station_means
    GROUP BY ALL
)
SELECT station_code, item_name, month_start, 24 * day(last_day(month_start)) AS expected_hours,
       coalesce(n_reported, 0) AS reported_hours, coalesce(n_valid, 0) AS valid_hours,
       valid_hours / expected_hours AS capture
FROM spans
LEFT JOIN reported USING (station_code, item_name, month_start)
LEFT JOIN vouched USING (station_code, item_name, month_start)
