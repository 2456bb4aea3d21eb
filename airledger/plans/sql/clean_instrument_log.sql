SELECT *
FROM typed_log
WHERE ts IS NOT NULL AND station_code IS NOT NULL AND status IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ts, station_code, item_code, status, remark ORDER BY ingest_seq) = 1
