SELECT ride_id, count(*) AS copies_cnt, count(DISTINCT (_batch_month, _source_file)) AS files_cnt,
    count(DISTINCT (
        rideable_type, started_at, ended_at, start_station_name, start_station_id,
        end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual
    )) AS variants_cnt,
    min(_batch_month) AS first_batch_month, max(_batch_month) AS last_batch_month,
    date_diff('month', first_batch_month, last_batch_month) >= count(DISTINCT _batch_month)
        AS skips_month
FROM raw_trips
WHERE ride_id IS NOT NULL
GROUP BY ride_id
HAVING count(*) > 1
