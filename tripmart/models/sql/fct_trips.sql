SELECT * EXCLUDE (
    start_station_name, end_station_name, start_lat, start_lng, end_lat, end_lng, ended_date_local
)
FROM trips_enriched
