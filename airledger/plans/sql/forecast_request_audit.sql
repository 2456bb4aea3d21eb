WITH asked AS (
    SELECT request_id, count(*) AS n FROM forecast_hours GROUP BY 1
), history AS (
    SELECT station_code AS station, count(*) AS n, max(ts) AS last_history_ts
    FROM complete_measurements
    GROUP BY 1
)
SELECT request_id,
       CASE WHEN asked.n IS NULL THEN 'invalid'
            WHEN history.n IS NULL THEN 'no_history'
            WHEN item_no IS NULL THEN 'unknown_pollutant' ELSE 'fitted' END AS outcome,
       coalesce(asked.n, 0) AS n_hours, coalesce(history.n, 0) AS n_history, last_history_ts
FROM forecast_requests
LEFT JOIN asked USING (request_id)
LEFT JOIN six_pollutants USING (item_name)
LEFT JOIN history ON station = read_code(station_code)
