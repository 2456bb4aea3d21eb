WITH valued AS (
    SELECT DISTINCT station_code, item_name, ts, true AS has_value
    FROM pollutant_values
    WHERE value IS NOT NULL
), logged AS (
    SELECT station_code, item_name, ts, bool_or(status = 0) AS has_normal
    FROM clean_instrument_log JOIN pollutant_lookup USING (item_code)
    WHERE measured
    GROUP BY ALL
)
SELECT station_code, item_name,
       count(*) FILTER (has_value AND has_normal) AS n_valid,
       count(*) FILTER (has_value AND NOT has_normal) AS n_faulty,
       count(*) FILTER (has_normal IS NULL) AS n_no_status,
       count(*) FILTER (has_value IS NULL) AS n_no_value
FROM valued FULL JOIN logged USING (station_code, item_name, ts)
GROUP BY ALL
