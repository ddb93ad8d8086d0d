SELECT started_date_local AS date_day, started_hour_local AS hour_of_day, rider_type, rideable_type,
    count(*) AS trips_cnt, count(*) FILTER (duration_minutes <= 1440) AS trips_under_24h_cnt,
    coalesce(sum(duration_minutes) FILTER (duration_minutes <= 1440), 0)
        AS duration_minutes_under_24h_sum
FROM fct_trips
WHERE started_date_local IS NOT NULL
GROUP BY ALL
