WITH named AS (
    SELECT l.item_code, item_name
    FROM pollutant_lookup l JOIN pollutants p USING (item_name)
    GROUP BY l.item_code, item_name
    QUALIFY row_number() OVER (PARTITION BY l.item_code ORDER BY min(line_no) DESC) = 1
)
SELECT station_code, ts, item_code, status, item_name, date_trunc('hour', ts) AS hour_ts, ingest_seq
FROM first_statuses LEFT JOIN named USING (item_code)
