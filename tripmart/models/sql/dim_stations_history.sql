WITH versions AS (
    SELECT * EXCLUDE (_snapshot_date) REPLACE (
        if(valid_from = min(valid_from) OVER (PARTITION BY station_id),
           '1900-01-01 00:00:00', valid_from) AS valid_from
    ), true AS is_in_gbfs
    FROM snp_stations
    UNION ALL BY NAME
    SELECT * EXCLUDE (first_trip_at, last_trip_at), '1900-01-01 00:00:00' AS valid_from,
        '9999-12-31 00:00:00' AS valid_to, false AS is_in_gbfs
    FROM stations_from_trips ANTI JOIN snp_stations USING (station_id)
)
SELECT md5(station_id || '-' || valid_from || '+00') AS station_version_key, *,
    valid_to = '9999-12-31 00:00:00' AS is_current
FROM versions
