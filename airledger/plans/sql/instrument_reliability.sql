WITH logged AS (
    SELECT station_code, item_code, date_trunc('hour', ts) AS hour_ts,
           bool_or(status != 0) AS faulty
    FROM first_statuses
    GROUP BY ALL
), after_fault AS (
    SELECT station_code, item_code, hour_ts + INTERVAL 1 HOUR AS hour_ts, true AS follows_fault
    FROM logged
    WHERE faulty
), counted AS (
    SELECT station_code, item_code, count(*) AS logged_hours,
           count(*) FILTER (faulty) AS faulty_hours,
           count(*) FILTER (faulty AND follows_fault IS NULL) AS n_failures
    FROM logged LEFT JOIN after_fault USING (station_code, item_code, hour_ts)
    GROUP BY ALL
)
SELECT *, (logged_hours - faulty_hours) / logged_hours AS availability,
       (logged_hours - faulty_hours) / nullif(n_failures, 0) AS hours_between_failures,
       faulty_hours / nullif(n_failures, 0) AS hours_to_repair
FROM counted
