SELECT 'stations_from_trips' AS changed_model, model_name,
    model_name IN ('stations_from_trips', 'dim_stations', 'dim_stations_history', 'rpt_station_daily')
        AS is_rebuilt,
    rows_cnt
FROM warehouse_full_build
UNION ALL
SELECT 'trips_enriched', model_name,
    model_name IN (
        'trips_enriched', 'fct_trips', 'fct_station_daily', 'rpt_trips_hourly', 'rpt_station_daily'
    ),
    rows_cnt
FROM warehouse_full_build
