SELECT request_id, station_code, item_name, ts,
       greatest(max(fit_at(ts)) FILTER (history = 'complete'), 0) AS standard_forecast,
       greatest(max(fit_at(ts)) FILTER (history = 'valid'), 0) AS valid_forecast
FROM forecast_hours
LEFT JOIN (SELECT * FROM calendar_fits WHERE history != 'earlier') USING (station_code, item_name)
GROUP BY request_id, station_code, item_name, ts
