SELECT d.station_id, d.date_day, d.net_flow,
    (sum(p.net_flow) FILTER (d.date_day - p.date_day < 7))::BIGINT AS net_flow_7d,
    (sum(p.net_flow) FILTER (d.date_day - p.date_day < 28))::BIGINT AS net_flow_28d,
    sum(p.net_flow)::BIGINT AS net_flow_to_date
FROM fct_station_daily d
JOIN fct_station_daily p ON p.station_id = d.station_id AND p.date_day <= d.date_day
GROUP BY ALL
