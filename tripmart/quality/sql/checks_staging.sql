SELECT * FROM (VALUES
    ('stg_trips', 'not_null', 'ride_id', (SELECT count(*) - count(ride_id) FROM stg_trips)),
    ('stg_trips', 'not_null', 'rideable_type',
        (SELECT count(*) - count(rideable_type) FROM stg_trips)),
    ('stg_trips', 'not_null', 'rider_type', (SELECT count(*) - count(rider_type) FROM stg_trips)),
    ('stg_trips', 'not_null', 'started_at', (SELECT count(*) - count(started_at) FROM stg_trips)),
    ('stg_trips', 'not_null', 'ended_at', (SELECT count(*) - count(ended_at) FROM stg_trips)),
    ('stg_trips', 'not_null', 'start_station_id',
        (SELECT count(*) - count(start_station_id) FROM stg_trips
         WHERE rideable_type = 'classic_bike')),
    ('stg_trips', 'accepted_values', 'rideable_type',
        (SELECT count(DISTINCT rideable_type) FROM stg_trips
         WHERE rideable_type NOT IN ('classic_bike', 'electric_bike'))),
    ('stg_trips', 'accepted_values', 'rider_type',
        (SELECT count(DISTINCT rider_type) FROM stg_trips
         WHERE rider_type NOT IN ('member', 'casual'))),
    ('stg_stations', 'not_null', 'station_id',
        (SELECT count(*) - count(station_id) FROM stg_stations)),
    ('stg_stations', 'not_null', 'gbfs_station_id',
        (SELECT count(*) - count(gbfs_station_id) FROM stg_stations)),
    ('stg_stations', 'not_null', 'capacity', (SELECT count(*) - count(capacity) FROM stg_stations)),
    ('stg_stations', 'accepted_range', 'capacity',
        (SELECT count(*) FROM stg_stations WHERE capacity < 0)),
    ('stg_stations', 'unique_combination', '*',
        (SELECT count(*) FROM (
            SELECT 1 FROM stg_stations GROUP BY station_id, _snapshot_date HAVING count(*) > 1)))
) outcomes(model_name, check_name, column_name, failures_cnt)
