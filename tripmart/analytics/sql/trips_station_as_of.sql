WITH versions AS (
    SELECT *, (valid_from || '+00')::TIMESTAMPTZ AS since, (valid_to || '+00')::TIMESTAMPTZ AS till
    FROM dim_stations_history
)
SELECT ride_id, start_station_id, s.station_version_key AS start_station_version_key,
    s.station_name AS start_station_name, s.region_id AS start_region_id,
    s.capacity AS start_capacity,
    end_station_id, e.station_version_key AS end_station_version_key,
    e.station_name AS end_station_name, e.region_id AS end_region_id, e.capacity AS end_capacity
FROM fct_trips
LEFT JOIN versions s
    ON s.station_id = start_station_id AND s.since <= started_at AND started_at < s.till
LEFT JOIN versions e ON e.station_id = end_station_id AND e.since <= ended_at AND ended_at < e.till
