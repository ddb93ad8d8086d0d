WITH months AS (
    SELECT month_start_date, rider_type, sum(r.trips_cnt)::BIGINT AS trips_cnt,
        coalesce(sum(r.trips_cnt) FILTER (rideable_type = 'electric_bike'), 0) / sum(r.trips_cnt)
            AS electric_share
    FROM rpt_trips_hourly r
    GROUP BY ALL
)
SELECT m.*, (m.trips_cnt - p.trips_cnt) / p.trips_cnt AS growth,
    (SELECT max(_batch_month) FROM raw_trips) > last_day(m.month_start_date) AS is_final
FROM months m
LEFT JOIN months p ON p.rider_type IS NOT DISTINCT FROM m.rider_type
    AND p.month_start_date + INTERVAL 1 MONTH = m.month_start_date
