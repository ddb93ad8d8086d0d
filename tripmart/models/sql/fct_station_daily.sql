SELECT station_id, wall_clock::DATE AS date_day,
    count(*) FILTER (bikes < 0) AS departures_cnt,
    count(*) FILTER (bikes < 0 AND rider_type = 'member') AS member_departures_cnt,
    count(*) FILTER (bikes < 0 AND rider_type = 'casual') AS casual_departures_cnt,
    count(*) FILTER (bikes < 0 AND rideable_type = 'electric_bike') AS electric_departures_cnt,
    count(*) FILTER (bikes > 0) AS arrivals_cnt,
    count(*) FILTER (bikes > 0 AND rider_type = 'member') AS member_arrivals_cnt,
    count(*) FILTER (bikes > 0 AND rider_type = 'casual') AS casual_arrivals_cnt,
    count(*) FILTER (bikes > 0 AND rideable_type = 'electric_bike') AS electric_arrivals_cnt,
    sum(bikes)::BIGINT AS net_flow
FROM trip_ends
WHERE wall_clock IS NOT NULL
GROUP BY ALL
