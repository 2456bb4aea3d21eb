SELECT upload_id, line_no, feed,
       cells[list_position(headers, 'Measurement date')] AS measurement_date,
       cells[list_position(headers, 'Station code')] AS station,
       cells[list_position(headers, 'Item code')] AS item,
       cells[list_position(headers, 'Instrument status')] AS instrument_status,
       cells[list_position(headers, 'SO2')] AS so2,
       cells[list_position(headers, 'NO2')] AS no2,
       cells[list_position(headers, 'O3')] AS o3,
       cells[list_position(headers, 'CO')] AS co,
       cells[list_position(headers, 'PM10')] AS pm10,
       cells[list_position(headers, 'PM2.5')] AS pm25,
       nullif(cells[list_position(headers, 'Remark')], '') AS remark
FROM csv_uploads
JOIN csv_upload_audit USING (upload_id)
JOIN upload_headers USING (upload_id)
JOIN upload_lines USING (upload_id)
WHERE verdict = 'accepted' AND line_no > 0
