WITH target AS (
    SELECT station_code, ts, arg_max([so2, no2, o3, co, pm10, pm25], ingest_seq) AS stored
    FROM clean_measurements
    GROUP BY 1, 2
), source AS (
    SELECT station_code, ts,
           last([so2, no2, o3, co, pm10, pm25] ORDER BY upload_id, line_no) AS sent
    FROM read_measurement_csv
    WHERE station_code IS NOT NULL AND ts IS NOT NULL
    GROUP BY 1, 2
), both_sides AS (
    SELECT *, [coalesce(sent[i], stored[i]) FOR i IN range(1, 7)] AS merged
    FROM target FULL JOIN source USING (station_code, ts)
)
SELECT station_code, ts, merged[1] AS so2, merged[2] AS no2, merged[3] AS o3, merged[4] AS co,
       merged[5] AS pm10, merged[6] AS pm25,
       CASE WHEN stored IS NULL THEN 'inserted' WHEN sent IS NULL THEN 'kept'
            WHEN merged IS DISTINCT FROM stored THEN 'updated' ELSE 'unchanged' END AS action
FROM both_sides
