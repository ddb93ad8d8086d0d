SELECT ride_id, _source_file, start_station_id, started_at, station_id IS NOT NULL AS is_matched,
    station_name, region_id, capacity
FROM stg_trips
LEFT JOIN (FROM dim_stations_history WHERE is_in_gbfs) ON station_id = start_station_id
    AND (valid_from || '+00')::TIMESTAMPTZ <= started_at
    AND started_at < (valid_to || '+00')::TIMESTAMPTZ
