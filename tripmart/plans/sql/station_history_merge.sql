WITH judged AS (
    SELECT v.* REPLACE (
        CASE WHEN v.valid_to = TIMESTAMPTZ '9999-12-31 00:00:00+00' AND (
            c.station_id IS NULL
            OR (v.station_name, v.region_id, v.capacity, v.is_charging, v.station_lat, v.station_lng)
            IS DISTINCT FROM
            (c.station_name, c.region_id, c.capacity, c.is_charging, c.station_lat, c.station_lng)
        )
        THEN coalesce(
            (SELECT timezone('UTC', max(_snapshot_date)::TIMESTAMP) FROM stations_current), v.valid_to
        )
        ELSE v.valid_to END AS valid_to
    )
    FROM stored_station_versions v
    LEFT JOIN stations_current c ON c.station_id = v.station_id
)
SELECT * REPLACE (
    strftime(timezone('UTC', valid_from), '%Y-%m-%d %H:%M:%S') AS valid_from,
    strftime(timezone('UTC', valid_to), '%Y-%m-%d %H:%M:%S') AS valid_to
)
FROM judged
UNION ALL
SELECT c.*, c._snapshot_date || ' 00:00:00', '9999-12-31 00:00:00'
FROM stations_current c
ANTI JOIN judged j
    ON j.station_id = c.station_id AND j.valid_to = TIMESTAMPTZ '9999-12-31 00:00:00+00'
