WITH offsets AS (
    SELECT station_id, date_trunc('month', started_date_local)::DATE AS month_start_date,
        floor(0.5 + 2 * 6371008.8 * asin(sqrt(least(1,
            sin(radians(start_lat - station_lat) / 2) ** 2
            + cos(radians(start_lat)) * cos(radians(station_lat))
                * sin(radians(start_lng - station_lng) / 2) ** 2
        ))))::BIGINT AS offset_m
    FROM trips_enriched
    JOIN dim_stations_history ON station_id = start_station_id
        AND (valid_from || '+00')::TIMESTAMPTZ <= started_at
        AND started_at < (valid_to || '+00')::TIMESTAMPTZ
    WHERE is_in_gbfs AND abs(start_lat) <= 90 AND abs(start_lng) <= 180
        AND abs(station_lat) <= 90 AND abs(station_lng) <= 180
)
SELECT station_id, month_start_date, count(*) AS departures_cnt,
    count(*) FILTER (offset_m > 100) AS far_cnt, avg(offset_m) AS avg_offset_m,
    max(offset_m) AS max_offset_m
FROM offsets
GROUP BY station_id, month_start_date
