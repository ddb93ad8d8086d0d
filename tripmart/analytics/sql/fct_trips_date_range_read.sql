SELECT started_date_local, start_station_id, _batch_month, count(*) AS trips_cnt,
    sum(distance_km) AS distance_km_sum
FROM fct_trips
WHERE started_date_local BETWEEN '2026-02-25' AND '2026-03-03'
GROUP BY ALL
