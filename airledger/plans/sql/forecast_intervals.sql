WITH fits AS (
    SELECT * FROM calendar_fits WHERE history = 'complete'
), residuals AS (
    SELECT station_code, item_name, list_sort(list(value - fit_at(ts))) AS errors
    FROM complete_values JOIN fits USING (station_code, item_name)
    GROUP BY 1, 2
), tails AS (
    SELECT station_code, item_name, errors[(len(errors) + 19) // 20] AS low,
           errors[(19 * len(errors) + 19) // 20] AS high
    FROM residuals
), asked AS (
    SELECT request_id, ts, fit_at(ts) AS fit, low, high
    FROM forecast_hours
    JOIN fits USING (station_code, item_name)
    JOIN tails USING (station_code, item_name)
)
SELECT request_id, ts, if(fit < 1e-9, 0, fit) AS forecast,
       if(fit + low < 1e-9, 0, fit + low) AS lower_bound,
       if(fit + high < 1e-9, 0, fit + high) AS upper_bound
FROM asked
