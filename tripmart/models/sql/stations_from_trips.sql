SELECT DISTINCT ON (station_id) station_id, station_name, station_lat, station_lng,
    min(instant) OVER station AS first_trip_at, max(instant) OVER station AS last_trip_at
FROM trip_ends
WINDOW station AS (PARTITION BY station_id)
ORDER BY station_id, instant DESC NULLS LAST,
    station_name NULLS FIRST, station_lat NULLS FIRST, station_lng NULLS FIRST
