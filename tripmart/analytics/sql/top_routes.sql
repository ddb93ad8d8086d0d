WITH routes AS (
    SELECT date_trunc('month', started_date_local)::DATE AS month_start_date, rider_type,
        start_station_id, end_station_id, count(*) AS trips_cnt
    FROM fct_trips
    WHERE started_date_local IS NOT NULL AND rider_type IN ('member', 'casual')
    GROUP BY ALL
)
SELECT month_start_date, rider_type,
    row_number() OVER (
        PARTITION BY month_start_date, rider_type
        ORDER BY trips_cnt DESC, start_station_id, end_station_id
    ) AS route_rank,
    start_station_id, end_station_id, s.station_name AS start_station_name,
    e.station_name AS end_station_name, trips_cnt
FROM routes
JOIN dim_stations s ON s.station_id = start_station_id
JOIN dim_stations e ON e.station_id = end_station_id
QUALIFY route_rank <= 10
