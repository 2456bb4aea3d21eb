WITH marked AS (
    SELECT *, (status = lag(status) OVER instrument
               AND date_diff('second', lag(ts) OVER instrument, ts) <= 3600) IS NOT TRUE AS opens
    FROM first_statuses
    WINDOW instrument AS (PARTITION BY station_code, item_code ORDER BY ts)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY station_code, item_code ORDER BY ts) AS run
    FROM marked
), episodes AS (
    SELECT station_code, item_code, min(ts) AS start_ts, max(ts) AS end_ts, status,
           count(*) AS n_rows
    FROM numbered
    WHERE status != 0
    GROUP BY station_code, item_code, run, status
)
SELECT e.*, (
    SELECT min(ts) FROM first_statuses s
    WHERE s.station_code = e.station_code AND s.item_code = e.item_code
      AND s.status = 0 AND s.ts > e.end_ts) AS recovered_ts
FROM episodes e
