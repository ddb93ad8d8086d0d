WITH placed AS (
    SELECT r.*, r._batch_month + INTERVAL 1 MONTH AS month_end, n.ride_id AS shared_id
    FROM raw_trips r
    LEFT JOIN (SELECT DISTINCT ride_id, _batch_month FROM raw_trips) n
        ON n.ride_id = r.ride_id AND n._batch_month = r._batch_month + INTERVAL 1 MONTH
)
SELECT _batch_month, count(*) AS rows_cnt,
    count(*) FILTER (started_at < _batch_month AND ended_at >= _batch_month AND ended_at < month_end)
        AS carried_in_cnt,
    count(*) FILTER (started_at >= _batch_month AND started_at < month_end AND ended_at >= month_end)
        AS overhang_cnt,
    count(*) FILTER (ended_at < _batch_month) AS late_cnt,
    count(DISTINCT shared_id) AS shared_with_next_cnt,
    CASE sign(overhang_cnt - carried_in_cnt) WHEN 1 THEN 'start' WHEN -1 THEN 'end' ELSE 'unknown' END
        AS cut_by
FROM placed
GROUP BY _batch_month
