WITH keys AS (
    SELECT 'fct_trips' AS model_name, 'ride_id' AS column_name, list(ride_id) AS key_values
    FROM fct_trips
    UNION ALL SELECT 'dim_stations', 'station_id', list(station_id) FROM dim_stations
    UNION ALL SELECT 'dim_date', 'date_day', list(date_day::TEXT) FROM dim_date
    UNION ALL SELECT 'dim_stations_history', 'station_version_key', list(station_version_key)
    FROM dim_stations_history
    UNION ALL SELECT 'dim_stations_history', '*', list(json_array(station_id, valid_from)::TEXT)
    FROM dim_stations_history
    UNION ALL SELECT 'fct_station_daily', '*', list(json_array(station_id, date_day)::TEXT)
    FROM fct_station_daily
    UNION ALL SELECT 'rpt_station_daily', '*', list(json_array(station_id, date_day)::TEXT)
    FROM rpt_station_daily
    UNION ALL SELECT 'rpt_trips_hourly', '*',
        list(json_array(date_day, hour_of_day, rider_type, rideable_type)::TEXT)
    FROM rpt_trips_hourly
)
SELECT model_name, if(column_name = '*', 'unique_combination', 'unique') AS check_name, column_name,
    coalesce(len([n FOR n IN map_values(list_histogram(key_values)) IF n > 1]), 0) AS failures_cnt
FROM keys
UNION ALL
SELECT model_name, 'not_null', column_name, coalesce(len(key_values) - list_count(key_values), 0)
FROM keys WHERE column_name <> '*'
UNION ALL
SELECT 'dim_stations', 'not_null', 'station_name', count(*) - count(station_name) FROM dim_stations
UNION ALL
SELECT 'dim_stations_history', 'not_null', 'station_id', count(*) - count(station_id)
FROM dim_stations_history
UNION ALL
SELECT 'fct_station_daily', 'not_null', 'station_id', count(*) - count(station_id)
FROM fct_station_daily
UNION ALL
SELECT 'fct_station_daily', 'not_null', 'date_day', count(*) - count(date_day)
FROM fct_station_daily
UNION ALL
SELECT 'fct_trips', 'relationships', 'start_station_id', count(start_station_id)
FROM fct_trips ANTI JOIN dim_stations ON station_id = start_station_id
UNION ALL
SELECT 'fct_trips', 'relationships', 'end_station_id', count(end_station_id)
FROM fct_trips ANTI JOIN dim_stations ON station_id = end_station_id
UNION ALL
SELECT 'fct_trips', 'relationships', 'started_date_local', count(started_date_local)
FROM fct_trips ANTI JOIN dim_date ON date_day = started_date_local
UNION ALL
SELECT 'fct_station_daily', 'relationships', 'station_id', count(station_id)
FROM fct_station_daily ANTI JOIN dim_stations USING (station_id)
UNION ALL
SELECT 'fct_station_daily', 'relationships', 'date_day', count(date_day)
FROM fct_station_daily ANTI JOIN dim_date USING (date_day)
UNION ALL
SELECT 'fct_trips', 'null_proportion', name, count(group_value)
FROM unnest(['start_station_id', 'end_station_id', 'distance_km']) limited(name)
LEFT JOIN check_null_proportion ON column_name = name AND group_value <> 'all rows'
GROUP BY name
UNION ALL
SELECT 'dim_stations_history', 'mutually_exclusive_ranges', '*', count(*) FROM (
    SELECT 1 FROM dim_stations_history
    QUALIFY valid_to <= valid_from
        OR valid_to > lead(valid_from) OVER (PARTITION BY station_id ORDER BY valid_from, valid_to)
)
UNION ALL
SELECT report_name, 'reconciles', '*', (NOT is_reconciled)::BIGINT FROM check_report_totals
