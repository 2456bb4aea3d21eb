SELECT station_code, ts::DATE AS day, count(*) AS n_rows,
       count(*) FILTER (status = 9) AS n_abnormal, count(*) FILTER (status != 0) AS n_not_normal
FROM clean_instrument_log
GROUP BY ALL
