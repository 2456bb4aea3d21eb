WITH centred AS (
    SELECT station_code, item_name, hour_ts, mean_value,
           median(mean_value) OVER (PARTITION BY item_name, hour_ts) AS network_median
    FROM hourly_station_means
    QUALIFY count(*) OVER (PARTITION BY item_name, hour_ts) >= 5
)
SELECT *, median(abs(mean_value - network_median)) OVER (PARTITION BY item_name, hour_ts)
    AS network_mad
FROM centred
QUALIFY network_mad > 1e-9 AND abs(mean_value - network_median) > 6 * network_mad + 1e-9
