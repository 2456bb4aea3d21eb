WITH cells AS (
    SELECT 'measurements' AS source, unnest([
        {column_name: 'measurement_date', cell: r.measurement_date, value: year(t.ts)::DOUBLE},
        {column_name: 'station_code', cell: r.station_code, value: t.station_code},
        {column_name: 'so2', cell: r.so2, value: t.so2},
        {column_name: 'no2', cell: r.no2, value: t.no2},
        {column_name: 'o3', cell: r.o3, value: t.o3},
        {column_name: 'co', cell: r.co, value: t.co},
        {column_name: 'pm10', cell: r.pm10, value: t.pm10},
        {column_name: 'pm25', cell: r.pm25, value: t.pm25}], recursive := true), ingest_seq
    FROM measurements r JOIN typed_measurements t USING (ingest_seq) RIGHT JOIN (SELECT 1) ON true
    UNION ALL
    SELECT 'instrument_log', unnest([
        {column_name: 'measurement_date', cell: r.measurement_date, value: year(t.ts)::DOUBLE},
        {column_name: 'station_code', cell: r.station_code, value: t.station_code},
        {column_name: 'item_code', cell: r.item_code, value: t.item_code},
        {column_name: 'instrument_status', cell: r.instrument_status, value: t.status}],
        recursive := true), ingest_seq
    FROM instrument_log r JOIN typed_log t USING (ingest_seq) RIGHT JOIN (SELECT 1) ON true
)
SELECT source, column_name,
       count(ingest_seq) - count(cell) AS n_null,
       count(cell) - count(value) AS n_junk,
       count(value) AS n_readable,
       count(*) FILTER (value < 0) AS n_negative
FROM cells
GROUP BY source, column_name
