WITH events AS (
    SELECT station_id, isodow(wall_clock) > 5 AS is_weekend, hour(wall_clock) AS hour_of_day, bikes
    FROM trip_ends
    WHERE wall_clock IS NOT NULL
), grid AS (
    SELECT *, unnest(range(24)) AS hour_of_day
    FROM (SELECT DISTINCT station_id, is_weekend FROM events)
), hours AS (
    SELECT station_id, is_weekend, hour_of_day, count(*) FILTER (bikes < 0) AS departures_cnt,
        count(*) FILTER (bikes > 0) AS arrivals_cnt, coalesce(sum(bikes), 0)::BIGINT AS net_flow
    FROM grid LEFT JOIN events USING (station_id, is_weekend, hour_of_day)
    GROUP BY ALL
)
SELECT *, sum(net_flow) OVER (PARTITION BY station_id, is_weekend ORDER BY hour_of_day)::BIGINT
    AS net_flow_since_midnight
FROM hours
