WITH days AS (
    SELECT date_day, coalesce(sum(trips_cnt), 0)::BIGINT AS trips_cnt
    FROM reported_days LEFT JOIN rpt_trips_hourly USING (date_day)
    GROUP BY date_day
)
SELECT d.date_day, d.trips_cnt, median(p.trips_cnt) AS expected_trips,
    CASE WHEN 2 * d.trips_cnt < expected_trips THEN 'low'
        WHEN d.trips_cnt > 2 * expected_trips THEN 'high' ELSE 'usual' END AS status
FROM days d
JOIN days p ON d.date_day - p.date_day IN (7, 14, 21, 28)
GROUP BY d.date_day, d.trips_cnt
HAVING count(*) = 4
