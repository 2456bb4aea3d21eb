WITH originals AS (
    SELECT station_code, item_name, ts, arg_min(value, measurement_seq) AS value
    FROM valid_readings
    GROUP BY 1, 2, 3
), marked AS (
    SELECT *, (value = lag(value) OVER series
               AND date_diff('second', lag(ts) OVER series, ts) <= 3600) IS NOT TRUE AS opens
    FROM originals
    WINDOW series AS (PARTITION BY station_code, item_name ORDER BY ts)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY station_code, item_name ORDER BY ts) AS run
    FROM marked
)
SELECT station_code, item_name, min(ts) AS start_ts, max(ts) AS end_ts, value, count(*) AS n_times
FROM numbered
GROUP BY station_code, item_name, run, value
HAVING max(ts) >= min(ts) + INTERVAL 5 HOUR
