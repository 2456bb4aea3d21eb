WITH ahead AS (
    SELECT *, date_trunc('hour', last_ts) + to_hours(n) AS ts
    FROM (SELECT *, unnest(range(1, 25)) AS n FROM calendar_fits WHERE history = 'complete')
)
SELECT station_code, item_name, n::INT AS lead_hours, ts, n_rows AS n_history,
       greatest(fit_at(ts), 0) AS forecast
FROM ahead
