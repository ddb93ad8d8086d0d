"""Fleet analysis: peak usage, unreturned bikes and trips that end outside a dock."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions import clock
from tripmart.functions.geo import is_on_globe
from tripmart.models.stations import POSITION_COLUMNS, filter_operational_stations
from tripmart.models.trips import filter_valid_duration_trips
from tripmart.operators.joins import join_lookup
from tripmart.operators.materialize import checkpoint, materialize_with_stats
from tripmart.operators.running import compute_balance_extremes
from tripmart.operators.spatial import join_within_radius


def peak_bikes_in_use(trips: DataFrame) -> DataFrame:
    """Return the peak number of concurrent trips per local day and when it was first reached.

    Trips are split at midnight so that each day can be aggregated independently.
    """
    day = F.col("date_day")
    start = F.col("started_at")
    end = F.col("ended_at")
    inclusive_end = F.timestamp_micros(F.unix_micros(end) - 1)
    intervals = filter_valid_duration_trips(trips).select(
        start,
        end,
        clock.local_date(start).alias("first"),
        clock.local_date(inclusive_end).alias("last"),
    )
    segments = intervals.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.datediff("last", "first")))
    ).withColumn("date_day", F.date_add("first", "offset"))

    segment_start = F.when(day == F.col("first"), start).otherwise(
        clock.at_hour(day, 0)
    )
    segment_end = F.when(day == F.col("last"), end)
    events = F.array(
        F.struct(segment_start.alias("at"), F.lit(1).alias("bikes")),
        F.struct(segment_end.alias("at"), F.lit(-1).alias("bikes")),
    )
    deltas = segments.select(day, F.inline(events)).where(F.col("at").isNotNull())
    minute_bucket = F.floor(F.unix_seconds("at") / 60)
    return compute_balance_extremes(
        deltas, ["date_day"], "at", "bikes", minute_bucket
    ).select(
        day,
        F.col("highest").alias("peak_trips_cnt"),
        F.col("highest_at").alias("peak_at"),
    )


def unreturned_bikes(trips: DataFrame) -> DataFrame:
    """Count trips that exceed 24 hours or end outside a dock, by start station and rider type."""
    is_overdue = F.col("is_over_24h")
    is_undocked = ~F.col("has_end_station")
    counts = trips.groupBy("start_station_id", "rider_type").agg(
        F.count("*").alias("trips_cnt"),
        F.count_if(is_overdue).alias("over_24h_cnt"),
        F.count_if(is_overdue & is_undocked).alias("unreturned_cnt"),
        F.count_if(~is_overdue & is_undocked).alias("undocked_cnt"),
    )
    affected = counts.where(F.greatest("over_24h_cnt", "undocked_cnt") > 0)
    return affected.withColumn(
        "unreturned_share", F.col("unreturned_cnt") / F.col("trips_cnt")
    )


def nearest_stations(
    trips: DataFrame, stations: DataFrame, radius_m: int = 500
) -> DataFrame:
    """Match each trip ending outside a dock to the nearest operational station within `radius_m`.

    Both sides are deduplicated by coordinates before the spatial join, so popular locations and
    shared placeholder coordinates do not cause join fan-out.
    """
    coord_cols = ("end_lat", "end_lng")
    undocked = trips.where(F.col("end_station_id").isNull() & is_on_globe(*coord_cols))
    trip_ends = checkpoint(undocked.select("ride_id", "ended_date_local", *coord_cols))
    min_station_id = F.min("station_id").alias("station_id")
    sites = (
        filter_operational_stations(stations)
        .groupBy(*POSITION_COLUMNS)
        .agg(min_station_id)
    )

    pairs = join_within_radius(
        trip_ends.select(*coord_cols).distinct(),
        sites,
        coord_cols,
        POSITION_COLUMNS,
        radius_m,
    )
    best_match = F.min(F.struct("distance_m", "station_id")).alias("best")
    nearest = pairs.groupBy(*coord_cols).agg(best_match)
    joined = join_lookup(
        trip_ends,
        materialize_with_stats(nearest.select(*coord_cols, "best.*")),
        {name: name for name in coord_cols},
        {"station_id": "nearest_station_id", "distance_m": "distance_m"},
    )
    return joined.drop(*coord_cols)
