SELECT d.station_id, date_trunc('month', date_day)::DATE AS month_start_date, count(*) AS days_cnt,
    sum(departures_cnt + arrivals_cnt) / sum(capacity) AS trips_per_dock_day,
    max((departures_cnt - arrivals_cnt) / capacity) AS worst_loss_share
FROM fct_station_daily d
JOIN dim_stations_history h ON h.station_id = d.station_id
    AND timezone('America/New_York', date_day + TIME '12:00') >= (valid_from || '+00')::TIMESTAMPTZ
    AND timezone('America/New_York', date_day + TIME '12:00') < (valid_to || '+00')::TIMESTAMPTZ
WHERE capacity > 0
GROUP BY ALL
