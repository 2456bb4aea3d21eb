SELECT r.station_code, item_name, r.ts::DATE AS day, min(r.ts) AS first_ts,
       max(r.value) AS peak_value, count(status_seq) > 0 AS confirmed
FROM pollutant_values r
JOIN pollutant_lookup USING (item_name)
LEFT JOIN valid_readings USING (measurement_seq, item_name)
WHERE r.value > bad
GROUP BY 1, 2, 3
