WITH counted AS (
    SELECT station_code, count(*) AS n_rows, count(*) FILTER (status = 9) AS n_abnormal,
           count(*) FILTER (status != 0) AS n_not_normal
    FROM clean_instrument_log
    GROUP BY ALL
)
SELECT *, n_not_normal / n_rows AS not_normal_share,
       if(n_abnormal > 0, row_number() OVER (ORDER BY n_abnormal DESC, station_code), NULL)
           AS abnormal_rank,
       if(n_not_normal > 0, row_number() OVER (ORDER BY n_not_normal DESC, station_code), NULL)
           AS not_normal_rank
FROM counted
