WITH steps AS (
    SELECT item_code, status AS from_status, lead(status) OVER instrument AS to_status
    FROM first_statuses
    WINDOW instrument AS (PARTITION BY station_code, item_code ORDER BY ts)
    QUALIFY date_diff('second', ts, lead(ts) OVER instrument) <= 3600
)
SELECT item_code, from_status, to_status, count(*) AS n_transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY item_code, from_status) AS share
FROM steps
GROUP BY 1, 2, 3
