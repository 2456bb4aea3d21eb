SELECT item_name,
       last(read_code(item_code) ORDER BY line_no) AS item_code,
       first(read_number(good) ORDER BY line_no) AS good,
       first(read_number(normal) ORDER BY line_no) AS normal,
       first(read_number(bad) ORDER BY line_no) AS bad,
       count(*) AS n_lines,
       item_name IN (SELECT item_name FROM six_pollutants) AS measured
FROM pollutants
WHERE item_name IS NOT NULL
GROUP BY item_name
