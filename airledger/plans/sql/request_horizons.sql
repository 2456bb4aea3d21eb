WITH asked AS (
    SELECT 'forecast' AS kind, * FROM forecast_hours UNION ALL SELECT 'fault', * FROM fault_hours
)
SELECT kind, request_id, station_code, ts, strftime(ts, '%Y-%m-%d %H:%M:%S') AS time_key,
       hour(ts)::INT AS hour, (isodow(ts) - 1)::INT AS weekday, month(ts)::INT AS month
FROM asked
