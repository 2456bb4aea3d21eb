WITH spreads AS (
    SELECT item_name, hour(ts)::INT AS hour, count(*) AS n_readings,
           avg(value) AS mean_value, stddev_samp(value) AS stddev_value
    FROM valid_readings
    GROUP BY ALL
)
SELECT *, stddev_value IS NOT NULL AND row_number() OVER (
    PARTITION BY item_name ORDER BY round(stddev_value, 9) DESC NULLS LAST, hour) = 1
    AS most_variable
FROM spreads
