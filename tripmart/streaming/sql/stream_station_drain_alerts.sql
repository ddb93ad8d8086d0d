WITH events AS (
    SELECT DISTINCT ride_id, unnest([start_station_id, end_station_id]) AS station_id,
        unnest([started_at, ended_at]) AS instant, unnest([-1, 1]) AS bikes
    FROM stg_trips
), windowed AS (
    SELECT station_id, bikes, (epoch_us(instant) // 900000000 - unnest(range(4))) * 900 AS opens
    FROM events
    WHERE ride_id IS NOT NULL AND station_id IS NOT NULL AND instant IS NOT NULL
)
SELECT station_id, to_timestamp(opens) AS window_start, to_timestamp(opens + 3600) AS window_end,
    count(*) FILTER (bikes < 0) AS departures_cnt, count(*) FILTER (bikes > 0) AS arrivals_cnt,
    sum(bikes)::BIGINT AS net_flow
FROM windowed
GROUP BY station_id, opens
HAVING net_flow <= -3
