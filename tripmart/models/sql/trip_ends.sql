-- Each departure (-1 bike) and arrival (+1 bike) at a station.
WITH sides AS (
    SELECT rider_type, rideable_type, unnest([-1, 1]) AS bikes,
        unnest([start_station_id, end_station_id]) AS station_id,
        unnest([start_station_name, end_station_name]) AS station_name,
        unnest([start_lat, end_lat]) AS station_lat,
        unnest([start_lng, end_lng]) AS station_lng,
        unnest([started_at, ended_at]) AS instant,
        unnest([started_at_local, ended_at_local]) AS wall_clock
    FROM trips_enriched
)
SELECT * FROM sides WHERE station_id IS NOT NULL
