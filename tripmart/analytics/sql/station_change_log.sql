SELECT coalesce(n.station_id, o.station_id) AS station_id,
    coalesce(n.valid_from, o.valid_to)::TIMESTAMP::DATE AS change_date,
    CASE WHEN n.station_id IS NULL THEN 'removed'
        WHEN o.station_id IS NOT NULL THEN 'changed'
        WHEN n.valid_from = min(n.valid_from) OVER (PARTITION BY n.station_id) THEN 'first_seen'
        ELSE 'returned' END AS change_type,
    CASE WHEN n.station_id = o.station_id THEN concat_ws(',',
        CASE WHEN n.station_name IS DISTINCT FROM o.station_name THEN 'station_name' END,
        CASE WHEN n.region_id IS DISTINCT FROM o.region_id THEN 'region_id' END,
        CASE WHEN n.capacity IS DISTINCT FROM o.capacity THEN 'capacity' END,
        CASE WHEN n.is_charging IS DISTINCT FROM o.is_charging THEN 'is_charging' END,
        CASE WHEN n.station_lat IS DISTINCT FROM o.station_lat THEN 'station_lat' END,
        CASE WHEN n.station_lng IS DISTINCT FROM o.station_lng THEN 'station_lng' END
    ) END AS changed_columns,
    o.capacity AS capacity_before, n.capacity AS capacity_after
FROM snp_stations n
FULL JOIN (FROM snp_stations WHERE valid_to < '9999') o
    ON o.station_id = n.station_id AND o.valid_to = n.valid_from
