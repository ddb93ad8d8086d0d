WITH days AS (
    SELECT station_id, bikes_needed + docks_needed AS swing FROM station_intraday_swing
)
SELECT station_id, capacity, count(*) AS active_days_cnt,
    count(*) FILTER (swing > capacity) AS truck_days_cnt,
    list_sort(list(swing))[(9 * count(*) + 9) // 10] AS docks_advised, max(swing) AS greatest_swing
FROM days JOIN stations_current USING (station_id)
WHERE capacity > 0
GROUP BY station_id, capacity
