SELECT short_name AS station_id, station_id AS gbfs_station_id, name AS station_name, region_id,
    capacity, is_charging, lat AS station_lat, lon AS station_lng,
    _feed_last_updated, _snapshot_date, _loaded_at
FROM raw_stations
