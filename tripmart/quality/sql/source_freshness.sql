WITH newest AS (
    SELECT 'raw_trips' AS source_name, max(_loaded_at) AS last_loaded_at, 45 AS warn, 75 AS fail
    FROM raw_trips
    UNION ALL SELECT 'raw_stations', max(_loaded_at), 2, 4 FROM raw_stations
), checked AS (
    SELECT *, timezone(
        'UTC', unnest(['2026-05-11', '2026-05-13', '2026-07-01', '2026-08-01'])::TIMESTAMP
    ) AS checked_at
    FROM newest
)
SELECT source_name, checked_at, last_loaded_at,
    (epoch_us(checked_at) - epoch_us(last_loaded_at)) // 1000000 AS age_seconds,
    CASE WHEN age_seconds IS NULL OR age_seconds > fail * 86400 THEN 'error'
        WHEN age_seconds > warn * 86400 THEN 'warn' ELSE 'pass' END AS status
FROM checked
