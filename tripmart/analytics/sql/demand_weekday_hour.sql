WITH cells AS (
    SELECT dayofweek(date_day) + 1 AS day_of_week, unnest(range(24)) AS hour_of_day,
        count(*) AS days_cnt
    FROM reported_days
    GROUP BY day_of_week
)
SELECT day_of_week, hour_of_day, days_cnt, coalesce(sum(r.trips_cnt), 0)::BIGINT AS trips_cnt,
    coalesce(sum(r.trips_cnt), 0) / days_cnt AS avg_trips,
    coalesce(sum(r.trips_cnt) FILTER (rider_type = 'member'), 0) / days_cnt AS avg_member_trips,
    coalesce(sum(r.trips_cnt) FILTER (rider_type = 'casual'), 0) / days_cnt AS avg_casual_trips
FROM cells LEFT JOIN rpt_trips_hourly r USING (day_of_week, hour_of_day)
GROUP BY day_of_week, hour_of_day, days_cnt
