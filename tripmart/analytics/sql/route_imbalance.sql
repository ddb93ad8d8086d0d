WITH losses AS (
    SELECT o.origin AS from_station_id, o.destination AS to_station_id, o.trips AS trips_cnt,
        coalesce(b.trips, 0) AS return_trips_cnt, trips_cnt - return_trips_cnt AS net_bikes
    FROM route_counts o
    LEFT JOIN route_counts b ON b.origin = o.destination AND b.destination = o.origin
    WHERE net_bikes > 0
)
SELECT *, net_bikes / sum(net_bikes) OVER (PARTITION BY from_station_id) AS loss_share FROM losses
