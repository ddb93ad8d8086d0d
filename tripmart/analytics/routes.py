"""Trip analytics by station pair and by region."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.models.stations import StationSource, with_station_columns
from tripmart.models.trips import (
    ELECTRIC,
    RIDER_TYPES,
    ROUTE_KEY,
    filter_docked_trips,
    filter_one_way_trips,
    start_month,
    filter_valid_duration_trips,
)
from tripmart.operators.joins import HotKeyConfig, point_in_time_join, with_group_share
from tripmart.operators.materialize import materialize_with_stats
from tripmart.operators.ranking import top_per_group
from tripmart.operators.running import exact_percentiles

_VERSION_COLUMNS = ("station_version_key", "station_name", "region_id", "capacity")


def with_stations_as_of(
    trips: DataFrame, history: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add both stations' `columns` with a point-in-time join, prefixed `start_` and `end_`."""
    versions = materialize_with_stats(
        history.select("station_id", "valid_from", "valid_to", *columns)
    )
    hot_keys = HotKeyConfig(
        trips.select(F.explode(F.array(*ROUTE_KEY))), ["started_at", "ended_at"]
    )
    for side, time_column in (("start", "started_at"), ("end", "ended_at")):
        join_keys = {f"{side}_station_id": "station_id"}
        aliases = {name: f"{side}_{name}" for name in columns}
        trips = point_in_time_join(
            trips, versions, join_keys, time_column, aliases, hot_keys
        )
    return trips


def trips_station_as_of(trips: DataFrame, history: DataFrame) -> DataFrame:
    """Return each ride with the station versions valid at its start and end times."""
    station_columns = ("station_id", *_VERSION_COLUMNS)
    output_columns = [
        f"{side}_{name}" for side in ("start", "end") for name in station_columns
    ]
    rides = trips.select("ride_id", *ROUTE_KEY, "started_at", "ended_at")
    return with_stations_as_of(rides, history, _VERSION_COLUMNS).select(
        "ride_id", *output_columns
    )


def region_flows(trips: DataFrame, history: DataFrame) -> DataFrame:
    """Count monthly trips between regions, using each station's region as of the trip."""
    dated_trips = trips.where(F.col("started_date_local").isNotNull())
    with_regions = with_stations_as_of(dated_trips, history, ["region_id"])
    flows = with_regions.groupBy(start_month(), "start_region_id", "end_region_id").agg(
        F.count("*").alias("trips_cnt"),
        F.count_if(F.col("rideable_type") == ELECTRIC).alias("electric_trips_cnt"),
    )
    origin_keys = ["month_start_date", "start_region_id"]
    return with_group_share(flows, origin_keys, "trips_cnt", "origin_share")


def departures_between(trips: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Aggregate trips and kilometres by day, start station and batch over an inclusive date range.

    Late-arriving trips can be in any later batch, so partitions cannot be pruned. The fact table
    is sorted by start date, so the scan skips other dates using Parquet statistics.
    """
    in_range = trips.where(F.col("started_date_local").between(start_date, end_date))
    return in_range.groupBy(
        "started_date_local", "start_station_id", "_batch_month"
    ).agg(
        F.count("*").alias("trips_cnt"), F.sum("distance_km").alias("distance_km_sum")
    )


def pair_traffic(trips: DataFrame) -> DataFrame:
    """Count trips per station pair: `upward` is `low_id` to `high_id`, `downward` the reverse."""
    is_upward = F.col("start_station_id") < F.col("end_station_id")
    pair_keys = F.least(*ROUTE_KEY).alias("low_id"), F.greatest(*ROUTE_KEY).alias(
        "high_id"
    )
    return (
        filter_one_way_trips(trips)
        .groupBy(*pair_keys)
        .agg(
            F.count_if(is_upward).alias("upward"),
            F.count_if(~is_upward).alias("downward"),
        )
    )


def route_imbalance(trips: DataFrame) -> DataFrame:
    """Return routes with a net outflow of bikes, and each one's share of its origin's total."""
    low, high, upward, downward = map(
        F.col, ("low_id", "high_id", "upward", "downward")
    )
    imbalanced_pairs = pair_traffic(trips).where(upward != downward)
    net_outflows = imbalanced_pairs.select(
        F.when(upward > downward, low).otherwise(high).alias("from_station_id"),
        F.when(upward > downward, high).otherwise(low).alias("to_station_id"),
        F.greatest(upward, downward).alias("trips_cnt"),
        F.least(upward, downward).alias("return_trips_cnt"),
        F.abs(upward - downward).alias("net_bikes"),
    )
    return with_group_share(
        net_outflows, ["from_station_id"], "net_bikes", "loss_share"
    )


def top_routes(trips: DataFrame, stations: StationSource, top_n: int = 10) -> DataFrame:
    """Return the `top_n` busiest routes per month and rider type, with current station names."""
    group_keys = ["month_start_date", "rider_type"]
    eligible = filter_docked_trips(trips).where(
        F.col("started_date_local").isNotNull() & F.col("rider_type").isin(*RIDER_TYPES)
    )
    routes = eligible.groupBy(start_month(), "rider_type", *ROUTE_KEY).agg(
        F.count("*").alias("trips_cnt")
    )
    top = top_per_group(
        routes, group_keys, [F.desc("trips_cnt"), *ROUTE_KEY], top_n, "route_rank"
    )
    top = with_station_columns(top, stations, ["station_name"], ("start_", "end_"))
    return top.select(
        *group_keys,
        "route_rank",
        *ROUTE_KEY,
        "start_station_name",
        "end_station_name",
        "trips_cnt",
    )


def duration_percentiles(trips: DataFrame, min_trips: int = 5) -> DataFrame:
    """Compute exact p50 and p90 durations per route and bike type with at least `min_trips`."""
    percentiles = exact_percentiles(
        filter_valid_duration_trips(filter_one_way_trips(trips)),
        [*ROUTE_KEY, "rideable_type"],
        "duration_minutes",
        {"p50_minutes": 50, "p90_minutes": 90},
    )
    frequent_routes = percentiles.where(F.col("rows_cnt") >= min_trips)
    return frequent_routes.withColumnRenamed("rows_cnt", "trips_cnt")
