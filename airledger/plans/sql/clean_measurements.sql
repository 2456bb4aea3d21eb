SELECT *
FROM typed_measurements
WHERE ts IS NOT NULL AND station_code IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ts, station_code, so2, no2, o3, co, pm10, pm25, remark ORDER BY ingest_seq) = 1
