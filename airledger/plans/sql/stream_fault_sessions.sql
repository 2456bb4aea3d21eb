WITH marked AS (
    SELECT *, date_diff('second', lag(ts) OVER (PARTITION BY station_code ORDER BY ts), ts) > 7200
        AS opens
    FROM clean_instrument_log
    WHERE status != 0
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY station_code ORDER BY ts) AS incident
    FROM marked
)
SELECT station_code, min(ts) AS start_ts, max(ts) AS end_ts, count(DISTINCT ts) AS n_times,
       count(DISTINCT item_code) AS n_items, bool_or(status = 9) AS has_abnormal
FROM numbered
GROUP BY station_code, incident
