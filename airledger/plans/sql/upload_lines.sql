-- The lines of all uploads that are not blank, with the header as line 0.
WITH texts AS (
    SELECT upload_id, [
        line FOR line IN regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n')
        IF trim(line, ' ' || chr(9)) != ''] AS lines
    FROM csv_uploads
), numbered AS (
    SELECT upload_id, generate_subscripts(lines, 1) - 1 AS line_no, unnest(lines) || ',' AS line
    FROM texts
)
SELECT upload_id, line_no, regexp_full_match(line, '(("([^"]|"")*"|[^",]*),)+') AS well_quoted,
       [if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell)
        FOR cell IN regexp_extract_all(line, '("([^"]|"")*"|[^",]*),', 1)] AS cells
FROM numbered
