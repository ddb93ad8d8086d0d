SELECT station_id, date_day, station_name, region_id, capacity,
    (station_lat || ',' || station_lng).replace('nan', 'NaN').replace('inf', 'Infinity')
        AS station_location,
    month_start_date, is_weekend,
    departures_cnt, arrivals_cnt, net_flow, electric_departures_cnt, electric_arrivals_cnt
FROM fct_station_daily
JOIN dim_stations USING (station_id)
JOIN dim_date USING (date_day)
