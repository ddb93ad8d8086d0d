-- DuckDB reads a repeated clock time as its second occurrence, so an hour earlier is tried first.
WITH later AS (
    SELECT *,
        timezone('America/New_York', started_at) AS start_later,
        timezone('America/New_York', ended_at) AS end_later
    FROM raw_trips
), instants AS (
    SELECT *,
        if(timezone('America/New_York', start_later - INTERVAL 1 HOUR) = started_at,
           start_later - INTERVAL 1 HOUR, start_later) AS start_instant,
        if(timezone('America/New_York', end_later - INTERVAL 1 HOUR) = ended_at,
           end_later - INTERVAL 1 HOUR, end_later) AS end_instant,
        epoch_us(start_instant) - epoch_us(end_instant) BETWEEN 1 AND 3599999999 AS slipped
    FROM later
)
SELECT ride_id, start_station_id, end_station_id, rideable_type, member_casual AS rider_type,
    start_station_name, end_station_name, start_lat, start_lng, end_lat, end_lng,
    started_at AS started_at_local, start_instant AS started_at,
    ended_at AS ended_at_local, if(slipped, end_instant + INTERVAL 1 HOUR, end_instant) AS ended_at,
    slipped AS is_dst_adjusted, _source_file, _batch_month, _loaded_at
FROM instants
