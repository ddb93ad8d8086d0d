-- Every copy of a ride, numbered from the one that wins.
SELECT *, row_number() OVER (
    PARTITION BY ride_id
    ORDER BY _batch_month DESC, _source_file DESC, rideable_type DESC NULLS LAST,
        started_at_local DESC NULLS LAST, ended_at_local DESC NULLS LAST,
        start_station_name DESC NULLS LAST, start_station_id DESC NULLS LAST,
        end_station_name DESC NULLS LAST, end_station_id DESC NULLS LAST,
        start_lat DESC NULLS LAST, start_lng DESC NULLS LAST,
        end_lat DESC NULLS LAST, end_lng DESC NULLS LAST,
        rider_type DESC NULLS LAST, _loaded_at DESC
) AS copy_rank
FROM stg_trips
WHERE ride_id IS NOT NULL
