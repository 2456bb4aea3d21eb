WITH RECURSIVE links AS (
    SELECT unnest([station_code, other_station]) AS near,
           unnest([other_station, station_code]) AS far
    FROM similar_stations
    WHERE round(correlation, 9) >= 0.8
), reachable(station_code, near) AS (
    SELECT DISTINCT station_code, station_code FROM daily_station_means WHERE item_name = 'PM2.5'
    UNION
    SELECT station_code, far FROM reachable JOIN links USING (near)
)
SELECT station_code, min(near) AS group_id, count(*) AS group_size FROM reachable GROUP BY 1
