SELECT ingest_seq, read_time(measurement_date) AS ts, read_code(station_code) AS station_code,
       read_code(item_code) AS item_code, read_code(instrument_status) AS status, remark
FROM instrument_log
