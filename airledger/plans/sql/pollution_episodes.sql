WITH high AS (
    SELECT *, hour_ts - to_hours(
        row_number() OVER (PARTITION BY station_code, item_name ORDER BY hour_ts)) AS spell
    FROM hourly_station_means JOIN pollutant_lookup USING (item_name)
    WHERE mean_value - normal > 1e-9
)
SELECT station_code, item_name, min(hour_ts) AS start_ts, max(hour_ts) AS end_ts,
       count(*) AS n_hours, max(mean_value) AS peak_value, avg(mean_value) AS mean_value
FROM high
GROUP BY station_code, item_name, spell
HAVING count(*) >= 3
