WITH unlabelled AS (
    SELECT *
    FROM pollutant_values ANTI JOIN first_statuses USING (station_code, ts, item_code)
    WHERE value IS NOT NULL AND item_code IS NOT NULL
)
SELECT measurement_seq, item_name, r.station_code, r.ts, value,
       arg_max(status, s.ts) AS status, max(s.ts) AS status_ts
FROM unlabelled r
LEFT JOIN first_statuses s
    ON s.station_code = r.station_code AND s.item_code = r.item_code
   AND s.ts < r.ts AND s.ts >= r.ts - INTERVAL 7200 SECOND
GROUP BY 1, 2, 3, 4, 5
