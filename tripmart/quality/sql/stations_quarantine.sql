SELECT *, concat_ws(',',
    CASE WHEN short_name IS NULL THEN 'null_short_name' END,
    CASE WHEN station_id IS NULL THEN 'null_feed_id' END,
    CASE WHEN capacity IS NULL THEN 'null_capacity' WHEN capacity < 0 THEN 'negative_capacity' END,
    CASE WHEN count(*) OVER (PARTITION BY short_name, _snapshot_date) > 1 THEN 'listed_twice' END
) AS reasons
FROM raw_stations
QUALIFY reasons <> ''
