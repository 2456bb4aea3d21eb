SELECT station_code, ts, item_code,
       count(DISTINCT status) AS n_statuses,
       first(status ORDER BY ingest_seq) AS first_status,
       last(status ORDER BY ingest_seq) AS last_status,
       bool_or(status = 0) AS has_normal
FROM clean_instrument_log
WHERE item_code IS NOT NULL
GROUP BY station_code, ts, item_code
HAVING n_statuses > 1
