SELECT measurement_seq, ingest_seq AS status_seq, item_name, station_code, ts, value
FROM pollutant_values JOIN clean_instrument_log USING (station_code, ts, item_code)
WHERE value IS NOT NULL AND status = 0
