SELECT * FROM daily_listings WHERE _snapshot_date = (SELECT max(_snapshot_date) FROM raw_stations)
