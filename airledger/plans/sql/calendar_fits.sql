-- Calendar models on each kind of history: all complete rows, the valid readings, and the complete
-- rows before a date.
WITH cutoffs AS (
    SELECT DISTINCT station_code, unnest([month_start, DATE '2023-01-01']) AS cutoff
    FROM complete_values
), histories AS (
    SELECT 'complete' AS history, NULL::DATE AS cutoff, station_code, item_name, ts, value
    FROM complete_values
    UNION ALL
    SELECT 'valid', NULL, station_code, item_name, ts, value FROM valid_readings
    UNION ALL
    SELECT 'earlier', cutoff, station_code, item_name, ts, value
    FROM complete_values JOIN cutoffs USING (station_code)
    WHERE ts < cutoff
), scalers AS (
    SELECT *, hour(ts) AS h, isodow(ts) - 1 AS w, month(ts) AS m,
           avg(value) OVER series AS intercept,
           [avg(h) OVER series, avg(w) OVER series, avg(m) OVER series] AS means,
           [coalesce(nullif(stddev_pop(h) OVER series, 0), 1),
            coalesce(nullif(stddev_pop(w) OVER series, 0), 1),
            coalesce(nullif(stddev_pop(m) OVER series, 0), 1)] AS scales
    FROM histories
    WINDOW series AS (PARTITION BY history, cutoff, station_code, item_name)
), scaled AS (
    SELECT *, value - intercept AS y, (h - means[1]) / scales[1] AS a,
           (w - means[2]) / scales[2] AS b, (m - means[3]) / scales[3] AS c
    FROM scalers
), equations AS (
    SELECT history, cutoff, station_code, item_name, count(*) AS n_rows, max(ts) AS last_ts,
           any_value(intercept) AS intercept,
           any_value(means) AS means, any_value(scales) AS scales,
           [avg(a * a), avg(a * b), avg(a * c)]::DOUBLE[3] AS r1,
           [avg(a * b), avg(b * b), avg(b * c)]::DOUBLE[3] AS r2,
           [avg(a * c), avg(b * c), avg(c * c)]::DOUBLE[3] AS r3,
           [avg(a * y), avg(b * y), avg(c * y)]::DOUBLE[3] AS g
    FROM scaled
    GROUP BY history, cutoff, station_code, item_name
), adjugates AS (
    SELECT *, array_cross_product(r2, r3) AS c1, array_cross_product(r3, r1) AS c2,
           array_cross_product(r1, r2) AS c3, (array_dot_product(r1, c1) < 1e-11)::INT AS singular
    FROM equations
), regular AS (
    -- At rank 2 the adjugate spans the null space. Adding it leaves only the shortest solution.
    SELECT *, [r1[i] + singular * c1[i] FOR i IN [1, 2, 3]]::DOUBLE[3] AS s1,
           [r2[i] + singular * c2[i] FOR i IN [1, 2, 3]]::DOUBLE[3] AS s2,
           [r3[i] + singular * c3[i] FOR i IN [1, 2, 3]]::DOUBLE[3] AS s3
    FROM adjugates
), solved AS (
    SELECT *, if(
        c1[1] + c2[2] + c3[3] < 1e-11,
        [x / greatest(r1[1] + r2[2] + r3[3], 1) FOR x IN g],
        [x / array_dot_product(s1, array_cross_product(s2, s3)) FOR x IN [
            array_dot_product(g, array_cross_product(s2, s3)),
            array_dot_product(g, array_cross_product(s3, s1)),
            array_dot_product(g, array_cross_product(s1, s2))]]) AS coefficients
    FROM regular
)
SELECT history, cutoff, station_code, item_name, n_rows, last_ts,
       means, scales, intercept, coefficients
FROM solved
