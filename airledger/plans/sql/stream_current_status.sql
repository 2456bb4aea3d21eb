SELECT station_code, item_code, max(l.ts) AS ts,
       first(l.status ORDER BY l.ts DESC, ingest_seq) AS status,
       max(l.ts) FILTER (l.status = 0) AS last_normal_ts,
       max(l.ts) FILTER (l.status != 0) AS last_fault_ts
FROM clean_instrument_log l
WHERE item_code IS NOT NULL
GROUP BY 1, 2
