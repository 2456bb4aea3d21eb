SELECT now.station_code, now.item_name, now.hour_ts, count(*)::INT AS n_hours,
       if(count(*) >= if(now.item_name IN ('O3', 'CO'), 6, 18), avg(past.mean_value), NULL)
           AS rolling_mean
FROM hourly_station_means now JOIN hourly_station_means past USING (station_code, item_name)
WHERE past.hour_ts <= now.hour_ts
  AND past.hour_ts > now.hour_ts - to_hours(if(now.item_name IN ('O3', 'CO'), 8, 24))
GROUP BY 1, 2, 3
