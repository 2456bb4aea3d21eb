WITH arrivals AS (
    SELECT 'measurements' AS source, station_code, ingest_seq, ts FROM typed_measurements
    UNION ALL
    SELECT 'instrument_log', station_code, ingest_seq, ts FROM typed_log
), delays AS (
    SELECT source, station_code, date_diff('second', ts,
               max(ts) OVER (PARTITION BY source, station_code ORDER BY ingest_seq)) AS lateness
    FROM arrivals
    WHERE ts IS NOT NULL AND station_code IS NOT NULL
)
SELECT source, station_code, count(*) AS n_rows, count(*) FILTER (lateness > 0) AS n_late,
       count(*) FILTER (lateness > 86400) AS n_over_day, max(lateness) AS max_lateness_s
FROM delays
GROUP BY ALL
