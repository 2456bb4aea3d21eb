SELECT upload_id, line_no, read_time(measurement_date) AS ts, read_code(station) AS station_code,
       read_number(so2) AS so2, read_number(no2) AS no2, read_number(o3) AS o3,
       read_number(co) AS co, read_number(pm10) AS pm10, read_number(pm25) AS pm25, remark
FROM upload_cells
WHERE feed = 'measurement'
