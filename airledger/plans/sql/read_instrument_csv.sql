WITH lines AS (
    SELECT upload_id, line_no, read_time(measurement_date) AS ts,
           read_code(station) AS station_code, read_code(item) AS item_code,
           read_code(instrument_status) AS status
    FROM upload_cells
    WHERE feed = 'instrument'
)
SELECT *, ts IS NOT NULL AND station_code + item_code + status IS NOT NULL AND count(status) OVER (
    PARTITION BY ts, station_code, item_code ORDER BY upload_id, line_no) = 1 AS is_first
FROM lines
