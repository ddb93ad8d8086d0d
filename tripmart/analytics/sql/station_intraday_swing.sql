WITH balances AS (
    SELECT station_id, wall_clock::DATE AS date_day, wall_clock, bikes,
        sum(bikes) OVER (PARTITION BY station_id, wall_clock::DATE ORDER BY wall_clock)::BIGINT
            AS balance
    FROM trip_ends
    WHERE wall_clock IS NOT NULL
)
SELECT station_id, date_day, greatest(0, -min(balance)) AS bikes_needed,
    greatest(0, max(balance)) AS docks_needed,
    first(wall_clock ORDER BY balance, wall_clock) FILTER (balance < 0) AS lowest_at_local,
    sum(bikes)::BIGINT AS net_flow
FROM balances
GROUP BY station_id, date_day
