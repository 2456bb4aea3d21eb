WITH long AS (
    SELECT ingest_seq AS measurement_seq, station_code, ts,
           unnest(['SO2', 'NO2', 'O3', 'CO', 'PM10', 'PM2.5']) AS item_name,
           unnest([so2, no2, o3, co, pm10, pm25]) AS value
    FROM clean_measurements
)
SELECT long.*, item_code FROM long LEFT JOIN pollutant_lookup USING (item_name)
