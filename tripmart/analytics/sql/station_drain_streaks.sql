WITH losing AS (
    SELECT *, date_day - 1 IS DISTINCT FROM lag(date_day) OVER station AS starts
    FROM fct_station_daily
    WHERE net_flow < 0
    WINDOW station AS (PARTITION BY station_id ORDER BY date_day)
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY station_id ORDER BY date_day) AS streak FROM losing
)
SELECT station_id, min(date_day) AS first_day, max(date_day) AS last_day, count(*) AS days_cnt,
    -sum(net_flow)::BIGINT AS bikes_lost
FROM numbered
GROUP BY station_id, streak
HAVING count(*) >= 3
