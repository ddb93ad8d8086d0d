-- The one row that counts for each station and snapshot day.
SELECT DISTINCT ON (station_id, _snapshot_date) * EXCLUDE (_feed_last_updated, _loaded_at)
FROM stg_stations
WHERE station_id IS NOT NULL
ORDER BY station_id, _snapshot_date, gbfs_station_id DESC NULLS LAST, station_name DESC NULLS LAST,
    region_id DESC NULLS LAST, capacity DESC NULLS LAST, is_charging DESC NULLS LAST,
    station_lat DESC NULLS LAST, station_lng DESC NULLS LAST
