WITH flows AS (
    SELECT date_trunc('month', started_date_local)::DATE AS month_start_date, start_region_id,
        end_region_id, count(*) AS trips_cnt,
        count(*) FILTER (rideable_type = 'electric_bike') AS electric_trips_cnt
    FROM fct_trips JOIN trips_station_as_of USING (ride_id)
    WHERE started_date_local IS NOT NULL
    GROUP BY ALL
)
SELECT *, trips_cnt / sum(trips_cnt) OVER (PARTITION BY month_start_date, start_region_id)
    AS origin_share
FROM flows
