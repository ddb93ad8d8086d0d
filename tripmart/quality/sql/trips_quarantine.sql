SELECT *, concat_ws(',',
    CASE WHEN ride_id IS NULL THEN 'null_ride_id' END,
    CASE WHEN rideable_type IS NULL THEN 'null_rideable_type'
        WHEN rideable_type NOT IN ('classic_bike', 'electric_bike') THEN 'bad_rideable_type' END,
    CASE WHEN member_casual IS NULL THEN 'null_rider_type'
        WHEN member_casual NOT IN ('member', 'casual') THEN 'bad_rider_type' END,
    CASE WHEN started_at IS NULL THEN 'null_started_at' END,
    CASE WHEN ended_at IS NULL THEN 'null_ended_at' END,
    CASE WHEN rideable_type = 'classic_bike' AND start_station_id IS NULL
        THEN 'classic_without_start' END
) AS reasons
FROM raw_trips
WHERE reasons <> ''
