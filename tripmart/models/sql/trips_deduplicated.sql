WITH used AS (
    SELECT DISTINCT unnest([start_station_id, end_station_id]) AS id FROM raw_trips
), mends AS (
    SELECT id[:-2] AS short_id, id FROM used WHERE regexp_full_match(id, '[0-9]+[.][0-9]0')
)
SELECT c.* EXCLUDE (copy_rank) REPLACE (
    coalesce(s.id, c.start_station_id) AS start_station_id,
    coalesce(e.id, c.end_station_id) AS end_station_id
)
FROM ranked_copies c
LEFT JOIN mends s ON s.short_id = c.start_station_id
LEFT JOIN mends e ON e.short_id = c.end_station_id
WHERE copy_rank = 1
