WITH seasonal AS (
    SELECT *, CASE WHEN month(date_day) IN (12, 1, 2) THEN 'winter'
        WHEN month(date_day) <= 5 THEN 'spring'
        WHEN month(date_day) <= 8 THEN 'summer' ELSE 'autumn' END AS season
    FROM rpt_trips_hourly
)
SELECT grouping(season, hour_of_day, rider_type) AS grouping_level, season, hour_of_day, rider_type,
    sum(s.trips_cnt)::BIGINT AS trips_cnt,
    sum(duration_minutes_under_24h_sum) / nullif(sum(trips_under_24h_cnt), 0) AS avg_duration_minutes,
    sum(round_trips_cnt) / sum(s.trips_cnt) AS round_trip_share,
    sum(s.trips_cnt) / (SELECT sum(trips_cnt) FROM seasonal) AS trips_share
FROM seasonal s
GROUP BY CUBE (season, hour_of_day, rider_type)
HAVING count(*) > 0
