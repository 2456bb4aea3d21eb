WITH graded AS (
    SELECT *, CASE WHEN value <= good THEN 1 WHEN value <= normal THEN 2
                   WHEN value <= bad THEN 3 ELSE 4 END AS grade
    FROM valid_readings
    JOIN pollutant_lookup USING (item_name)
    JOIN six_pollutants USING (item_name)
    WHERE good IS NOT NULL AND normal IS NOT NULL AND bad IS NOT NULL
)
SELECT station_code, date_trunc('hour', ts) AS hour_ts,
       ['Good', 'Normal', 'Bad', 'Very bad'][max(grade)] AS band,
       first(item_name ORDER BY grade DESC, item_no) AS leading_item,
       count(DISTINCT item_name)::INT AS n_pollutants
FROM graded
GROUP BY 1, 2
