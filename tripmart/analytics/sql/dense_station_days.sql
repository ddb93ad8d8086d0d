WITH active AS (
    FROM fct_station_daily SEMI JOIN dim_date USING (date_day)
), grid AS (
    SELECT station_id, unnest((
        SELECT generate_series(min(date_day), max(date_day), INTERVAL 1 DAY) FROM active
    ))::DATE AS date_day
    FROM dim_stations
)
SELECT station_id, date_day, coalesce(departures_cnt, 0) AS departures_cnt,
    coalesce(arrivals_cnt, 0) AS arrivals_cnt, coalesce(active.net_flow, 0) AS net_flow,
    active.net_flow IS NULL AS is_idle
FROM grid LEFT JOIN active USING (station_id, date_day)
