SELECT date_day, started_hour_local AS hour_of_day, rider_type, rideable_type,
    month_start_date, day_name, day_of_week, is_weekend, count(*) AS trips_cnt,
    count(*) FILTER (duration_minutes <= 1440) AS trips_under_24h_cnt,
    coalesce(sum(duration_minutes) FILTER (duration_minutes <= 1440), 0)
        AS duration_minutes_under_24h_sum,
    count(*) FILTER (is_round_trip) AS round_trips_cnt
FROM fct_trips
JOIN dim_date ON date_day = started_date_local
GROUP BY ALL
