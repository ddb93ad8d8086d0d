WITH uses AS (
    SELECT id, count(*) AS n
    FROM (SELECT unnest([start_station_id, end_station_id]) AS id FROM raw_trips)
    GROUP BY id
)
SELECT s.id AS station_id, s.id || '0' AS padded_id, s.n AS uses_cnt,
    coalesce(t.n, 0) AS twin_uses_cnt,
    CASE WHEN t.n > 0 THEN 'lost_zero'
        WHEN s.id IN (SELECT short_name FROM raw_stations) THEN 'truly_short'
        WHEN s.id || '0' IN (SELECT short_name FROM raw_stations) THEN 'twin_in_feed_only'
        ELSE 'unknown' END AS verdict
FROM uses s
LEFT JOIN uses t ON t.id = s.id || '0'
WHERE regexp_full_match(s.id, '[0-9]+[.][0-9]')
