WITH lines AS (
    SELECT 'measurements' AS source, ts,
           ingest_seq IN (SELECT ingest_seq FROM clean_measurements) AS kept
    FROM typed_measurements
    UNION ALL
    SELECT 'instrument_log', ts, ingest_seq IN (SELECT ingest_seq FROM clean_instrument_log)
    FROM typed_log
)
SELECT source, ts::DATE AS day, count(*) AS n_lines, count(*) FILTER (kept) AS n_clean,
       min(ts) FILTER (kept) AS first_ts, max(ts) FILTER (kept) AS last_ts
FROM lines
GROUP BY ALL
