SELECT station_code, ts, item_code, status, ingest_seq
FROM typed_log
WHERE ts IS NOT NULL AND station_code IS NOT NULL AND item_code IS NOT NULL AND status IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_code, ts, item_code ORDER BY ingest_seq) = 1
