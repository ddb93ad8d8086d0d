WITH orphans AS (
    SELECT 'start_station_id' AS column_name, start_station_id AS orphan_value
    FROM fct_trips ANTI JOIN stations_current ON station_id = start_station_id
    UNION ALL
    SELECT 'end_station_id', end_station_id
    FROM fct_trips ANTI JOIN stations_current ON station_id = end_station_id
    UNION ALL
    SELECT 'started_date_local', started_date_local::TEXT
    FROM fct_trips ANTI JOIN dim_date ON date_day = started_date_local
)
SELECT *, count(*) AS rows_cnt FROM orphans WHERE orphan_value IS NOT NULL GROUP BY ALL
