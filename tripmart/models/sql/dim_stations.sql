SELECT station_id, gbfs_station_id, ifnull(c.station_name, t.station_name) AS station_name,
    region_id, capacity, is_charging,
    ifnull(c.station_lat, t.station_lat) AS station_lat,
    ifnull(c.station_lng, t.station_lng) AS station_lng,
    _snapshot_date IS NOT NULL AS is_in_gbfs, first_trip_at, last_trip_at
FROM stations_current c
FULL JOIN stations_from_trips t USING (station_id)
