-- The trips from each station to each station.
SELECT start_station_id AS origin, end_station_id AS destination, count(*) AS trips
FROM fct_trips
WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
GROUP BY ALL
