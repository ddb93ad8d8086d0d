SELECT start_station_id, rider_type, count(*) AS trips_cnt,
    count(*) FILTER (is_over_24h) AS over_24h_cnt,
    count(*) FILTER (is_over_24h AND end_station_id IS NULL) AS unreturned_cnt,
    count(*) FILTER (NOT is_over_24h AND end_station_id IS NULL) AS undocked_cnt,
    unreturned_cnt / trips_cnt AS unreturned_share
FROM fct_trips
GROUP BY start_station_id, rider_type
HAVING over_24h_cnt + undocked_cnt > 0
