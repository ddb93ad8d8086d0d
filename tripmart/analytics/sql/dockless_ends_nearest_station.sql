-- 500 metres are less than 0.005 degrees of latitude.
WITH ends AS (
    FROM trips_enriched
    WHERE end_station_id IS NULL AND abs(end_lat) <= 90 AND abs(end_lng) <= 180
), near AS (
    SELECT ride_id, station_id, floor(0.5 + 2 * 6371008.8 * asin(sqrt(least(1,
        sin(radians(end_lat - station_lat) / 2) ** 2
        + cos(radians(end_lat)) * cos(radians(station_lat))
            * sin(radians(end_lng - station_lng) / 2) ** 2
    ))))::BIGINT AS distance_m
    FROM ends
    JOIN stations_current ON station_lat BETWEEN end_lat - 0.005 AND end_lat + 0.005
    WHERE capacity > 0 AND abs(station_lat) <= 90 AND abs(station_lng) <= 180
)
SELECT DISTINCT ON (e.ride_id) e.ride_id, ended_date_local, station_id AS nearest_station_id,
    distance_m
FROM ends e
LEFT JOIN near n ON n.ride_id = e.ride_id AND distance_m <= 500
ORDER BY e.ride_id, distance_m, station_id
