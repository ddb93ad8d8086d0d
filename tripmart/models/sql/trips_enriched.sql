WITH measured AS (
    SELECT *,
        ((epoch_us(ended_at) - epoch_us(started_at)) // 1000000) / 60 AS duration_minutes,
        CASE WHEN isfinite(start_lat + start_lng + end_lat + end_lng) THEN
            2 * 6371.0088 * asin(sqrt(least(1, abs(
                sin(radians(end_lat - start_lat) / 2) ** 2
                + cos(radians(start_lat)) * cos(radians(end_lat))
                    * sin(radians(end_lng - start_lng) / 2) ** 2
            ))))
        END AS distance_km
    FROM trips_deduplicated
)
SELECT ride_id, start_station_id, end_station_id, rideable_type, rider_type,
    start_station_name, end_station_name, start_lat, start_lng, end_lat, end_lng,
    duration_minutes, distance_km, end_station_id IS NOT NULL AS has_end_station,
    (start_station_id = end_station_id) IS TRUE AS is_round_trip,
    duration_minutes > 1440 AS is_over_24h, is_dst_adjusted,
    started_at_local::DATE AS started_date_local, ended_at_local::DATE AS ended_date_local,
    hour(started_at_local) AS started_hour_local,
    started_at_local, started_at, ended_at_local, ended_at, _batch_month
FROM measured
