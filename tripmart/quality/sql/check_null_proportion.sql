WITH cells AS (
    SELECT _batch_month,
        unnest(['start_station_id', 'end_station_id', 'distance_km']) AS column_name,
        unnest([start_station_id IS NULL, end_station_id IS NULL, distance_km IS NULL]) AS missing,
        unnest([5, 20, 20]) AS limit_per_mille
    FROM fct_trips
)
SELECT column_name, coalesce(_batch_month::TEXT, 'all rows') AS group_value, count(*) AS total_cnt,
    count(*) FILTER (missing) AS null_cnt, null_cnt / total_cnt AS null_proportion
FROM cells
GROUP BY column_name, limit_per_mille, ROLLUP (_batch_month)
HAVING null_cnt * 1000 > limit_per_mille * total_cnt
