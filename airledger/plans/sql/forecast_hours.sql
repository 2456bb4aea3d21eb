SELECT request_id, read_code(station_code) AS station_code, item_name,
       unnest(generate_series(start_ts, end_ts, INTERVAL 1 HOUR)) AS ts
FROM forecast_requests
WHERE read_code(station_code) IS NOT NULL AND start_ts <= end_ts
