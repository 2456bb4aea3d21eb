WITH labelled AS (
    SELECT ingest_seq, (ts < '2023-01-01') IS TRUE AS in_training, ts IS NULL AS imputed,
           hour(ts) AS h, isodow(ts) - 1 AS w, month(ts) AS m
    FROM typed_log
    WHERE station_code IS NOT NULL AND item_code IS NOT NULL AND status IS NOT NULL
), scaler AS (
    SELECT avg(h) AS mean_h, if(min(h) = max(h), 1, stddev_pop(h)) AS scale_h,
           avg(w) AS mean_w, if(min(w) = max(w), 1, stddev_pop(w)) AS scale_w,
           avg(m) AS mean_m, if(min(m) = max(m), 1, stddev_pop(m)) AS scale_m
    FROM labelled
    WHERE in_training
)
SELECT ingest_seq, in_training, imputed,
       (coalesce(h, mean_h) - mean_h) / scale_h AS z_hour,
       (coalesce(w, mean_w) - mean_w) / scale_w AS z_weekday,
       (coalesce(m, mean_m) - mean_m) / scale_m AS z_month
FROM labelled, scaler
