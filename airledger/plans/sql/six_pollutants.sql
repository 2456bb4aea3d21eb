SELECT * FROM (VALUES ('SO2', 1), ('NO2', 2), ('O3', 3), ('CO', 4), ('PM10', 5), ('PM2.5', 6))
    AS listed(item_name, item_no)
