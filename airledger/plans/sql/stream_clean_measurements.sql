SELECT * EXCLUDE (ingest_seq) FROM clean_measurements
