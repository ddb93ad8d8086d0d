WITH totals AS (
    SELECT station_id, sum(departures_cnt)::BIGINT AS departures_cnt,
        sum(arrivals_cnt)::BIGINT AS arrivals_cnt, sum(net_flow)::BIGINT AS net_flow,
        count(*) FILTER (net_flow < 0) AS losing_days_cnt
    FROM fct_station_daily
    GROUP BY station_id
)
SELECT row_number() OVER (ORDER BY net_flow, station_id) AS loss_rank, station_id, station_name,
    capacity, departures_cnt, arrivals_cnt, net_flow, losing_days_cnt
FROM totals LEFT JOIN dim_stations USING (station_id)
WHERE net_flow < 0
QUALIFY loss_rank <= 20
