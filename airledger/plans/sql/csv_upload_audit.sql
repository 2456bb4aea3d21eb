SELECT upload_id,
       CASE WHEN (feed IN ('measurement', 'instrument')) IS NOT TRUE THEN 'unknown_feed'
            WHEN headers IS NULL THEN 'empty'
            WHEN NOT bool_and(well_quoted) THEN 'bad_quoting'
            WHEN NOT list_has_all(headers, ['Measurement date', 'Station code'])
              OR feed = 'instrument'
                 AND NOT list_has_all(headers, ['Item code', 'Instrument status'])
                THEN 'missing_column'
            WHEN max(len(cells)) > len(headers) THEN 'long_line'
            ELSE 'accepted' END AS verdict,
       count(*) FILTER (line_no > 0) AS n_lines
FROM csv_uploads LEFT JOIN upload_headers USING (upload_id) LEFT JOIN upload_lines USING (upload_id)
GROUP BY upload_id, feed, headers
