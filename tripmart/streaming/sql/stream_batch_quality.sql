SELECT _batch_month, count(*) AS rows_cnt, count(*) - count(start_station_id) AS null_start_cnt,
    count(*) - count(end_station_id) AS null_end_cnt,
    count(*) - count(start_lat + start_lng + end_lat + end_lng) AS null_position_cnt,
    count(*) FILTER (ended_at < started_at) AS backward_cnt,
    greatest(200 * null_start_cnt, 50 * null_end_cnt, 50 * null_position_cnt) > rows_cnt
        AS is_suspect
FROM raw_trips
GROUP BY _batch_month
