WITH reported AS (
    SELECT DISTINCT station_code, date_trunc('hour', ts) AS hour_ts FROM clean_measurements
), logged AS (
    SELECT DISTINCT station_code, date_trunc('hour', ts) AS hour_ts FROM clean_instrument_log
), gaps AS (
    SELECT station_code, hour_ts + INTERVAL 1 HOUR AS start_ts,
           lead(hour_ts) OVER (PARTITION BY station_code ORDER BY hour_ts) - INTERVAL 1 HOUR
               AS end_ts
    FROM reported
    QUALIFY start_ts <= end_ts
)
SELECT g.station_code, start_ts, end_ts, date_diff('hour', start_ts, end_ts) + 1 AS n_hours,
       count(l.hour_ts) AS n_logged_hours
FROM gaps g
LEFT JOIN logged l ON l.station_code = g.station_code AND l.hour_ts BETWEEN start_ts AND end_ts
GROUP BY 1, 2, 3
