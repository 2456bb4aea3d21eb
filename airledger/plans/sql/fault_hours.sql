SELECT request_id, read_code(station_code) AS station_code, item_name,
       unnest(range(date_trunc('hour', start_ts), end_ts + INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS ts
FROM fault_requests
WHERE read_code(station_code) IS NOT NULL
