WITH days AS (
    SELECT unnest(generate_series(min(_snapshot_date), max(_snapshot_date), INTERVAL 1 DAY))
        AS midnight
    FROM raw_stations
)
SELECT midnight::DATE AS date_day, region_id, count(*) AS stations_cnt,
    coalesce(sum(capacity) FILTER (capacity > 0), 0)::BIGINT AS docks_cnt,
    count(*) FILTER (capacity = 0) AS removed_stations_cnt,
    count(*) FILTER (is_charging) AS charging_stations_cnt
FROM days
JOIN snp_stations ON valid_from::TIMESTAMP <= midnight AND midnight < valid_to::TIMESTAMP
GROUP BY ALL
