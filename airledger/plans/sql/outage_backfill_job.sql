WITH readings AS (
    SELECT station_code, ts, [so2, no2, o3, co, pm10, pm25] AS cells FROM clean_measurements
    UNION ALL
    SELECT station_code, ts, [so2, no2, o3, co, pm10, pm25]
    FROM merge_uploaded_measurements
    WHERE action = 'inserted'
), statuses AS (
    SELECT station_code, ts, item_code, status FROM clean_instrument_log
    UNION ALL
    SELECT station_code, ts, item_code, status
    FROM read_instrument_csv ANTI JOIN clean_instrument_log USING (station_code, ts, item_code)
    WHERE is_first
), long AS (
    SELECT station_code, ts, unnest(cells) AS value,
           unnest(['SO2', 'NO2', 'O3', 'CO', 'PM10', 'PM2.5']) AS item_name
    FROM readings
), extended AS (
    SELECT station_code, item_name, ts::DATE AS day, count(value) AS n_after,
           avg(value) AS mean_after
    FROM long
    JOIN pollutant_lookup USING (item_name)
    JOIN statuses USING (station_code, ts, item_code)
    WHERE status = 0
    GROUP BY ALL
)
SELECT station_code, item_name, day, coalesce(n_readings, 0) AS n_before, n_after,
       mean_value AS mean_before, mean_after
FROM extended LEFT JOIN daily_station_means USING (station_code, item_name, day)
WHERE n_after > n_before
