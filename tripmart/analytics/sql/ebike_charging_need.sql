WITH candidates AS (
    SELECT region_id, station_id, sum(electric_arrivals_cnt)::BIGINT AS arrivals,
        sum(electric_departures_cnt)::BIGINT AS departures
    FROM stations_current JOIN fct_station_daily USING (station_id)
    WHERE NOT is_charging AND capacity > 0
    GROUP BY ALL
    HAVING arrivals > 0
)
SELECT region_id,
    row_number() OVER (PARTITION BY region_id ORDER BY arrivals DESC, station_id) AS region_rank,
    station_id, arrivals AS electric_arrivals_cnt, departures AS electric_departures_cnt,
    arrivals / sum(arrivals) OVER (PARTITION BY region_id) AS region_share
FROM candidates
QUALIFY region_rank <= 5
