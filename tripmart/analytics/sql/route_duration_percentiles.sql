SELECT start_station_id, end_station_id, rideable_type, count(*) AS trips_cnt,
    list_sort(list(duration_minutes))[(count(*) + 1) // 2] AS p50_minutes,
    list_sort(list(duration_minutes))[(9 * count(*) + 9) // 10] AS p90_minutes
FROM fct_trips
WHERE start_station_id <> end_station_id AND duration_minutes > 0 AND duration_minutes <= 1440
GROUP BY ALL
HAVING count(*) >= 5
