WITH versions AS (
    SELECT *, CASE WHEN good + normal + bad IS NULL THEN NULL
                   WHEN value <= good THEN 1 WHEN value <= normal THEN 2
                   WHEN value <= bad THEN 3 ELSE 4 END AS grade
    FROM pollutant_values LEFT JOIN pollutant_lookup USING (item_name)
    WHERE value IS NOT NULL
), moments AS (
    SELECT station_code, item_name,
           abs(arg_max(value, measurement_seq) - arg_min(value, measurement_seq)) AS change,
           arg_max(grade, measurement_seq) != arg_min(grade, measurement_seq) AS regraded
    FROM versions
    GROUP BY station_code, item_name, ts
)
SELECT station_code, item_name, count(*) AS n_times, count(*) FILTER (change > 0) AS n_revised,
       count(*) FILTER (regraded) AS n_band_changes,
       avg(change) FILTER (change > 0) AS mean_change, max(change) FILTER (change > 0) AS max_change
FROM moments
GROUP BY ALL
