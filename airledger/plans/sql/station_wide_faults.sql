WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY station_code, ts) AS n_items,
           count(*) OVER (PARTITION BY station_code, ts, status) AS n_alike
    FROM first_statuses
)
SELECT station_code, ts, n_items, count(*) AS n_faulty,
       first(status ORDER BY n_alike DESC, status) AS main_status,
       string_agg(item_code::VARCHAR, ',' ORDER BY item_code) AS faulty_items
FROM counted
WHERE status != 0
GROUP BY 1, 2, 3
HAVING count(*) >= 3
