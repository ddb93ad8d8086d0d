WITH days AS (
    SELECT day, lag(day) OVER (ORDER BY day) AS day_before,
        coalesce(lead(day) OVER (ORDER BY day), DATE '9999-12-31') AS day_after
    FROM (SELECT DISTINCT _snapshot_date AS day FROM raw_stations)
), marked AS (
    SELECT l.*, day_after, p.station_id IS NULL
        OR (l.station_name, l.region_id, l.capacity, l.is_charging, l.station_lat, l.station_lng)
        IS DISTINCT FROM
        (p.station_name, p.region_id, p.capacity, p.is_charging, p.station_lat, p.station_lng)
        AS opens
    FROM daily_listings l
    JOIN days ON day = l._snapshot_date
    LEFT JOIN daily_listings p ON p.station_id = l.station_id AND p._snapshot_date = day_before
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY station_id ORDER BY _snapshot_date) AS version
    FROM marked
)
SELECT * EXCLUDE (day_after, opens, version), _snapshot_date || ' 00:00:00' AS valid_from,
    max(day_after) OVER (PARTITION BY station_id, version) || ' 00:00:00' AS valid_to
FROM numbered
QUALIFY opens
