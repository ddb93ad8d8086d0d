WITH keys AS (
    SELECT 'trips_deduplicated' AS model_name, 'ride_id' AS column_name,
        list(ride_id) AS key_values
    FROM trips_deduplicated
    UNION ALL SELECT 'stations_current', 'station_id', list(station_id) FROM stations_current
    UNION ALL SELECT 'stations_from_trips', 'station_id', list(station_id) FROM stations_from_trips
), used AS (
    SELECT DISTINCT unnest([start_station_id, end_station_id]) AS id FROM trips_deduplicated
)
SELECT model_name, 'not_null' AS check_name, column_name,
    coalesce(len(key_values) - list_count(key_values), 0) AS failures_cnt
FROM keys
UNION ALL
SELECT model_name, 'unique', column_name,
    coalesce(len([n FOR n IN map_values(list_histogram(key_values)) IF n > 1]), 0)
FROM keys
UNION ALL
SELECT 'trips_enriched', 'not_null', 'duration_minutes', count(*) - count(duration_minutes)
FROM trips_enriched
UNION ALL
SELECT 'trips_enriched', 'accepted_range', 'duration_minutes', count(*)
FROM trips_enriched WHERE duration_minutes < 0
UNION ALL
SELECT 'trips_deduplicated', 'unrepaired_station_ids', '*', count(*)
FROM used WHERE regexp_full_match(id, '[0-9]+[.][0-9]') AND id || '0' IN (FROM used)
