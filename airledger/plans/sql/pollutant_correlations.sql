WITH ordered AS (SELECT * FROM hourly_station_means JOIN six_pollutants USING (item_name))
SELECT station_code, a.item_name AS item_a, b.item_name AS item_b, count(*) AS n_hours,
       if(max(a.mean_value) - min(a.mean_value) > 1e-9
          AND max(b.mean_value) - min(b.mean_value) > 1e-9,
          corr(a.mean_value, b.mean_value), NULL) AS correlation
FROM ordered a JOIN ordered b USING (station_code, hour_ts)
WHERE a.item_no < b.item_no
GROUP BY 1, 2, 3
