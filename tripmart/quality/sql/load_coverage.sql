WITH loaded AS (
    SELECT 'raw_trips' AS source_name, date_trunc('month', _batch_month)::DATE AS period_start,
        INTERVAL 1 MONTH AS step, count(*) AS n
    FROM raw_trips GROUP BY period_start
    UNION ALL
    SELECT 'raw_stations', _snapshot_date, INTERVAL 1 DAY, count(*)
    FROM raw_stations GROUP BY _snapshot_date
), periods AS (
    SELECT source_name, max(period_start) AS latest,
        unnest(generate_series(min(period_start), max(period_start) + step, step))::DATE
            AS period_start
    FROM loaded GROUP BY source_name, step
)
SELECT source_name, period_start, coalesce(n, 0) AS rows_cnt,
    CASE WHEN period_start > latest THEN 'next' WHEN n > 0 THEN 'loaded' ELSE 'missing' END AS status
FROM periods LEFT JOIN loaded USING (source_name, period_start)
