WITH signs AS (
    SELECT short_name AS station_id, _snapshot_date AS day, capacity > 0 AS working, 0 AS events
    FROM raw_stations WHERE short_name IS NOT NULL
    UNION ALL
    SELECT station_id, date_day, false, departures_cnt + arrivals_cnt
    FROM fct_station_daily WHERE date_day IN (SELECT _snapshot_date FROM raw_stations)
), days AS (
    SELECT station_id, bool_or(working) IS TRUE AS working, sum(events) AS events
    FROM signs
    GROUP BY station_id, day
)
SELECT station_id, count(*) FILTER (working) AS working_days_cnt,
    count(*) FILTER (working AND events = 0) AS idle_days_cnt,
    count(*) FILTER (NOT working AND events > 0) AS ghost_days_cnt,
    coalesce(sum(events) FILTER (NOT working), 0)::BIGINT AS ghost_events_cnt
FROM days
GROUP BY station_id
HAVING idle_days_cnt + ghost_days_cnt > 0
