SELECT 'stg_trips' AS model_name, false AS is_stored, count(*) AS rows_cnt FROM stg_trips
UNION ALL SELECT 'stg_stations', false, count(*) FROM stg_stations
UNION ALL SELECT 'trips_enriched', false, count(*) FROM trips_enriched
UNION ALL SELECT 'stations_current', false, count(*) FROM stations_current
UNION ALL SELECT 'trips_deduplicated', true, count(*) FROM trips_deduplicated
UNION ALL SELECT 'stations_from_trips', true, count(*) FROM stations_from_trips
UNION ALL SELECT 'snp_stations', true, count(*) FROM snp_stations
UNION ALL SELECT 'fct_trips', true, count(*) FROM fct_trips
UNION ALL SELECT 'fct_station_daily', true, count(*) FROM fct_station_daily
UNION ALL SELECT 'dim_stations', true, count(*) FROM dim_stations
UNION ALL SELECT 'dim_stations_history', true, count(*) FROM dim_stations_history
UNION ALL SELECT 'dim_date', true, count(*) FROM dim_date
UNION ALL SELECT 'rpt_trips_hourly', true, count(*) FROM rpt_trips_hourly
UNION ALL SELECT 'rpt_station_daily', true, count(*) FROM rpt_station_daily
