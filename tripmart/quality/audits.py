"""Audits of data quality issues in the raw trips and of the repairs applied during cleaning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.functions import clock, geo, text
from tripmart.models.stations import POSITION_COLUMNS
from tripmart.models.trips import ROUTE_KEY, start_month, explode_station_ids
from tripmart.operators.combine import union_all
from tripmart.operators.joins import semi_join, point_in_time_join
from tripmart.operators.materialize import materialize_with_stats
from tripmart.operators.periods import collect_distinct_days
from tripmart.operators.ranking import keep_latest
from tripmart.quality.checks import unique

_TRIP_VALUE_COLUMNS = [name for name in schemas.TRIP_RECORD.names if name != "ride_id"]


def find_duplicate_rides(raw_trips: DataFrame) -> DataFrame:
    """Return each duplicated ride with its number of copies, source files and variants.

    `skips_month` flags rides with a gap between batch months, which incremental monthly
    deduplication stores twice.
    """
    duplicates = _get_duplicate_ride_rows(raw_trips)
    first_month = F.min("_batch_month")
    last_month = F.max("_batch_month")
    months_spanned = (
        clock.month_number(last_month) - clock.month_number(first_month) + 1
    )
    months_present = F.count_distinct(clock.month_number(F.col("_batch_month")))
    return duplicates.groupBy("ride_id").agg(
        F.count("*").alias("copies_cnt"),
        F.count_distinct("_batch_month", "_source_file").alias("files_cnt"),
        F.count_distinct(F.struct(*_TRIP_VALUE_COLUMNS)).alias("variants_cnt"),
        first_month.alias("first_batch_month"),
        last_month.alias("last_batch_month"),
        (months_present < months_spanned).alias("skips_month"),
    )


def audit_short_station_ids(raw_trips: DataFrame, raw_stations: DataFrame) -> DataFrame:
    """Classify each trip station id with one decimal place, using the trips and the station feed.

    `lost_zero`: trips also use the padded id, so deduplication repairs it. `truly_short`: the feed
    lists the short id. `twin_in_feed_only`: only the feed has the padded id. Otherwise `unknown`.
    """
    station_id = F.col("station_id")
    all_ids = union_all(
        [
            explode_station_ids(raw_trips).withColumn("by_trip", F.lit(True)),
            raw_stations.select(F.col("short_name").alias("station_id")),
        ]
    )
    id_counts = (
        all_ids.where(text.is_short_id(station_id) | text.is_padded_id(station_id))
        .groupBy(station_id)
        .agg(
            F.count("by_trip").alias("uses"),
            F.max(F.col("by_trip").isNull()).alias("is_listed"),
        )
    )
    is_short = text.is_short_id(station_id)
    short_id = F.when(is_short, station_id).otherwise(text.unpad_station_id(station_id))
    short_id_stats = id_counts.groupBy(short_id.alias("station_id")).agg(
        F.sum(F.when(is_short, F.col("uses")).otherwise(0)).alias("uses_cnt"),
        F.sum(F.when(~is_short, F.col("uses")).otherwise(0)).alias("twin_uses_cnt"),
        F.bool_or(is_short & F.col("is_listed")).alias("is_listed"),
        F.bool_or(~is_short & F.col("is_listed")).alias("is_twin_listed"),
    )
    verdict = (
        F.when(F.col("twin_uses_cnt") > 0, "lost_zero")
        .when(F.col("is_listed"), "truly_short")
        .when(F.col("is_twin_listed"), "twin_in_feed_only")
        .otherwise("unknown")
    )
    return short_id_stats.where(F.col("uses_cnt") > 0).select(
        "station_id",
        text.pad_station_id(F.col("station_id")).alias("padded_id"),
        "uses_cnt",
        "twin_uses_cnt",
        verdict.alias("verdict"),
    )


def count_clock_repairs_by_day(enriched_trips: DataFrame) -> DataFrame:
    """Count trips per day with a DST repair, negative duration, or ambiguous or nonexistent time.

    Days without any are omitted. An `ambiguous` trip starts or ends in the repeated DST hour but
    was not adjusted, so it may still be an hour off.
    """
    start = F.col("started_at_local")
    end = F.col("ended_at_local")
    in_repeated_hour = clock.is_ambiguous_time(start) | clock.is_ambiguous_time(end)
    anomaly_conditions = {
        "adjusted_cnt": F.col("is_dst_adjusted"),
        "negative_cnt": F.col("duration_minutes") < 0,
        "ambiguous_cnt": ~F.col("is_dst_adjusted") & in_repeated_hour,
        "skipped_cnt": clock.is_nonexistent_time(start)
        | clock.is_nonexistent_time(end),
    }
    trips_with_times = enriched_trips.where(start.isNotNull() & end.isNotNull())
    daily_counts = trips_with_times.groupBy("started_date_local").agg(
        F.count("*").alias("trips_cnt"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in anomaly_conditions.items()
        ),
    )
    return daily_counts.where(F.greatest(*anomaly_conditions) > 0)


def audit_batch_boundaries(raw_trips: DataFrame) -> DataFrame:
    """Report each monthly batch's cutoff rule, late-arriving rows and overlap with the next batch.

    A batch should contain the trips that end in its month. A batch split by start date instead
    misses overnight trips from the previous month and duplicates trips in the next file.
    """
    batch_month = F.trunc("_batch_month", "month")
    started_month = _truncate_to_month("started_at")
    ended_month = _truncate_to_month("ended_at")
    batch_counts = raw_trips.groupBy("_batch_month").agg(
        F.count("*").alias("rows_cnt"),
        F.count_if((started_month < batch_month) & (ended_month == batch_month)).alias(
            "carried_in_cnt"
        ),
        F.count_if((started_month == batch_month) & (ended_month > batch_month)).alias(
            "overhang_cnt"
        ),
        F.count_if(ended_month < batch_month).alias("late_cnt"),
    )

    duplicates = _get_duplicate_ride_rows(raw_trips)
    # collect_set keeps each month once, regardless of how many duplicates a ride has.
    ride_months = duplicates.groupBy("ride_id").agg(
        F.collect_set("_batch_month").alias("months")
    )
    month_numbers = F.transform("months", clock.month_number)
    overlap_months = F.filter(
        "months",
        lambda month: F.array_contains(month_numbers, clock.month_number(month) + 1),
    )
    overlap_counts = (
        ride_months.select(F.explode(overlap_months).alias("_batch_month"))
        .groupBy("_batch_month")
        .count()
    )

    count_diff = F.col("overhang_cnt") - F.col("carried_in_cnt")
    return batch_counts.join(overlap_counts, "_batch_month", "left").select(
        *batch_counts.columns,
        F.zeroifnull("count").alias("shared_with_next_cnt"),
        F.when(count_diff > 0, "start")
        .when(count_diff < 0, "end")
        .otherwise("unknown")
        .alias("cut_by"),
    )


def find_incremental_drift(
    incremental: DataFrame, full_refresh: DataFrame
) -> DataFrame:
    """Return the incrementally deduplicated rows that a full refresh would drop or change."""
    renames = {
        name: f"full_{name.lstrip('_')}" for name in ("_batch_month", *ROUTE_KEY)
    }
    expected = full_refresh.select("ride_id", *renames).withColumnsRenamed(renames)
    same_batch, same_start, same_end = (
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in renames.items()
    )
    drift = F.when(~same_batch, "stale_copy").when(
        ~(same_start & same_end), "station_id"
    )
    comparison = incremental.join(expected, "ride_id", "left").select(
        "ride_id", "_batch_month", drift.alias("drift"), *ROUTE_KEY, *renames.values()
    )
    return comparison.where(F.col("drift").isNotNull())


def diff_reissued_trips(loaded: DataFrame, reissued: DataFrame) -> DataFrame:
    """Return the rides that the reissued raw trips would add, remove or change in their months."""
    key = ["_batch_month", "ride_id"]
    in_reissued_month = F.col("_batch_month").isin(
        collect_distinct_days(reissued, "_batch_month")
    )

    def deduplicate_rides(raw_trips: DataFrame, alias: str) -> DataFrame:
        comparable = raw_trips.where(in_reissued_month & F.col("ride_id").isNotNull())
        deduplicated = keep_latest(
            comparable, key, ["_source_file", *_TRIP_VALUE_COLUMNS]
        )
        return deduplicated.select(*key, F.struct(*_TRIP_VALUE_COLUMNS).alias(alias))

    old, new = F.col("old"), F.col("new")
    change_conditions = {
        name: ~old[name].eqNullSafe(new[name]) for name in _TRIP_VALUE_COLUMNS
    }
    changed_columns = text.concat_matching_labels(change_conditions)
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    joined = deduplicate_rides(loaded, "old").join(
        deduplicate_rides(reissued, "new"), key, "full"
    )
    return joined.where(~old.eqNullSafe(new)).select(
        *key,
        change_type.alias("change_type"),
        F.when(change_type == "changed", changed_columns).alias("changed_columns"),
    )


def audit_station_positions(
    enriched_trips: DataFrame, history: DataFrame, threshold_m: int = 100
) -> DataFrame:
    """Summarize the distance from trip starts to the station's feed position, by station and month.

    `far_cnt` counts trips beyond `threshold_m`. A few indicate GPS errors. Many indicate that the
    station version has the wrong coordinates, which makes maps of that month inaccurate.
    """
    positions = materialize_with_stats(
        history.select("station_id", *POSITION_COLUMNS, "valid_from", "valid_to")
    )
    start_coords = ("start_lat", "start_lng")
    departures = point_in_time_join(
        enriched_trips.where(geo.is_on_globe(*start_coords)),
        positions,
        {"start_station_id": "station_id"},
        "started_at",
        {name: name for name in POSITION_COLUMNS},
    )
    offsets = departures.where(geo.is_on_globe(*POSITION_COLUMNS)).select(
        F.col("start_station_id").alias("station_id"),
        start_month(),
        geo.distance_m(*start_coords, *POSITION_COLUMNS).alias("offset_m"),
    )
    return offsets.groupBy("station_id", "month_start_date").agg(
        F.count("*").alias("departures_cnt"),
        F.count_if(F.col("offset_m") > threshold_m).alias("far_cnt"),
        F.avg("offset_m").alias("avg_offset_m"),
        F.max("offset_m").alias("max_offset_m"),
    )


def _get_duplicate_ride_rows(raw_trips: DataFrame) -> DataFrame:
    """Return all rows with a duplicate ride id.

    The ids are found first, so that only the matching rows are shuffled with all their columns.
    """
    duplicate_ids = materialize_with_stats(
        unique(raw_trips, "ride_id").select("ride_id")
    )
    return semi_join(raw_trips, duplicate_ids, "ride_id")


def _truncate_to_month(local_time_column: str) -> Column:
    return F.trunc(F.col(local_time_column).cast("date"), "month")
