-- One running count over all time, with a step of 0 at every midnight.
WITH changes AS (
    SELECT unnest([started_at, ended_at]) AS instant, unnest([1, -1]) AS bikes
    FROM fct_trips
    WHERE duration_minutes > 0 AND duration_minutes <= 1440
), midnights AS (
    SELECT timezone('America/New_York', unnest(generate_series(
        min(instant)::DATE - 1, max(instant)::DATE + 1, INTERVAL 1 DAY
    ))) AS instant, 0 AS bikes
    FROM changes
), levels AS (
    SELECT instant, sum(bikes) OVER (ORDER BY instant)::BIGINT AS under_way
    FROM (FROM changes UNION ALL FROM midnights)
)
SELECT timezone('America/New_York', instant)::DATE AS date_day, max(under_way) AS peak_trips_cnt,
    first(instant ORDER BY under_way DESC, instant) AS peak_at
FROM levels
WHERE under_way > 0
GROUP BY date_day
