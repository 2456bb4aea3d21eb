WITH judged AS (
    SELECT 'measurements' AS source, ingest_seq,
           CASE WHEN ts IS NULL THEN 'bad_time'
                WHEN station_code IS NULL THEN 'bad_station' END AS flaw,
           min(ingest_seq) OVER (
               PARTITION BY ts, station_code, so2, no2, o3, co, pm10, pm25, remark) AS kept
    FROM typed_measurements
    UNION ALL
    SELECT 'instrument_log', ingest_seq,
           CASE WHEN ts IS NULL THEN 'bad_time'
                WHEN station_code IS NULL THEN 'bad_station'
                WHEN status IS NULL THEN 'bad_status' END,
           min(ingest_seq) OVER (PARTITION BY ts, station_code, item_code, status, remark)
    FROM typed_log
)
SELECT source, ingest_seq, coalesce(flaw, 'duplicate') AS reason,
       if(flaw IS NULL, kept, NULL) AS duplicate_of
FROM judged
WHERE flaw IS NOT NULL OR ingest_seq > kept
