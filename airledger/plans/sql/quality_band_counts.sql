WITH counted AS (
    SELECT item_name, count(value) AS total,
           unnest(['Good', 'Normal', 'Bad', 'Very bad']) AS band,
           unnest([count(*) FILTER (value <= good),
                   count(*) FILTER (good < value AND value <= normal),
                   count(*) FILTER (normal < value AND value <= bad),
                   count(*) FILTER (value > bad)]) AS n_readings
    FROM six_pollutants
    LEFT JOIN pollutant_lookup USING (item_name)
    LEFT JOIN valid_readings USING (item_name)
    GROUP BY item_name
)
SELECT item_name, band, n_readings, n_readings / nullif(total, 0) AS share FROM counted
