SELECT *, report_cnt = fact_cnt AS is_reconciled
FROM (VALUES
    ('rpt_trips_hourly', (SELECT coalesce(sum(trips_cnt), 0)::BIGINT FROM rpt_trips_hourly),
        (SELECT count(*) FROM fct_trips)),
    ('rpt_station_daily', (SELECT count(*) FROM rpt_station_daily),
        (SELECT count(*) FROM fct_station_daily))
) totals(report_name, report_cnt, fact_cnt)
