WITH widespread AS (
    SELECT item_name, hour_ts, avg((mean_value - normal > 1e-9)::INT) AS share,
           avg(mean_value) AS mean, count(*) AS reporting,
           hour_ts - to_hours(row_number() OVER (PARTITION BY item_name ORDER BY hour_ts)) AS spell
    FROM hourly_station_means JOIN pollutant_lookup USING (item_name)
    GROUP BY item_name, hour_ts
    HAVING share > 0.5
)
SELECT item_name, min(hour_ts) AS start_ts, max(hour_ts) AS end_ts, count(*) AS n_hours,
       min(reporting) AS n_stations, max(share) AS peak_share, max(mean) AS peak_mean
FROM widespread
GROUP BY item_name, spell
HAVING count(*) >= 3
