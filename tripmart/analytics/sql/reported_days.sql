-- Every day from the demand report's first to its last.
SELECT unnest(generate_series(min(date_day), max(date_day), INTERVAL 1 DAY))::DATE AS date_day
FROM rpt_trips_hourly
