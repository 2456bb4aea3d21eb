SELECT upload_id, [trim(cell, ' ' || chr(9)) FOR cell IN cells] AS headers
FROM upload_lines
WHERE line_no = 0
