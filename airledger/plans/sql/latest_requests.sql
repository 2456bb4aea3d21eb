WITH asked AS (
    SELECT 'forecast' AS kind, * FROM forecast_requests
    UNION ALL
    SELECT 'fault', * FROM fault_requests
)
SELECT kind, read_code(station_code) AS station_code, max(request_id) AS request_id
FROM asked
WHERE read_code(station_code) IS NOT NULL AND start_ts IS NOT NULL AND end_ts IS NOT NULL
GROUP BY 1, 2
