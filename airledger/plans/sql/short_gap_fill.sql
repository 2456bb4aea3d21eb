WITH neighbours AS (
    SELECT *, lead(mean_value) OVER series AS next_value,
           date_diff('hour', hour_ts, lead(hour_ts) OVER series) AS distance
    FROM hourly_station_means
    WINDOW series AS (PARTITION BY station_code, item_name ORDER BY hour_ts)
), absent_hours AS (
    SELECT *, unnest(range(1, distance)) AS step FROM neighbours WHERE distance <= 4
)
SELECT station_code, item_name, hour_ts, mean_value AS value, false AS filled FROM neighbours
UNION ALL
SELECT station_code, item_name, hour_ts + to_hours(step),
       mean_value + (next_value - mean_value) * step / distance, true
FROM absent_hours
