WITH sums AS (
    SELECT c.station_id, change_date, capacity_before, capacity_after,
        sum(n) FILTER (date_day < change_date) AS all_before,
        sum(n) FILTER (date_day >= change_date) AS all_after,
        coalesce(sum(n) FILTER (date_day < change_date AND d.station_id = c.station_id), 0)::BIGINT
            AS events_before_cnt,
        coalesce(sum(n) FILTER (date_day >= change_date AND d.station_id = c.station_id), 0)::BIGINT
            AS events_after_cnt
    FROM station_change_log c
    LEFT JOIN (SELECT *, departures_cnt + arrivals_cnt AS n FROM fct_station_daily) d
        ON date_day BETWEEN change_date - 14 AND change_date + 13
    WHERE change_type = 'changed' AND capacity_before <> capacity_after
    GROUP BY ALL
)
SELECT * EXCLUDE (all_before, all_after),
    (events_after_cnt / nullif(events_before_cnt, 0)) / (all_after / all_before) AS relative_change
FROM sums
