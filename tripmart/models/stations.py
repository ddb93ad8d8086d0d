"""Station models from the GBFS feed and from trip data, and the two dimensions that combine them."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.functions.clock import format_utc
from tripmart.functions.geo import is_on_globe
from tripmart.models.trips import explode_station_events
from tripmart.operators import history
from tripmart.operators.joins import semi_join
from tripmart.operators.materialize import Measured, materialize_with_stats
from tripmart.operators.periods import collect_distinct_days, get_latest_snapshot
from tripmart.operators.ranking import keep_latest
from tripmart.operators.sieve import BloomFilter, find_duplicate_hashes, short_hash

# A change in any of these columns starts a new station version. `gbfs_station_id` is not tracked.
TRACKED_COLUMNS = (
    "station_name",
    "region_id",
    "capacity",
    "is_charging",
    "station_lat",
    "station_lng",
)

POSITION_COLUMNS = ("station_lat", "station_lng")

# Station attributes available in both the feed and the trip data.
_DESCRIPTIVE_COLUMNS = ("station_name", *POSITION_COLUMNS)

# The station dimension, or a function that builds its rows for the given station IDs.
StationSource = DataFrame | Callable[[Measured], DataFrame]


def deduplicate_daily_listings(staged: DataFrame) -> DataFrame:
    """Deduplicate listings by station and snapshot date, keeping the row that sorts highest."""
    listings = staged.where(F.col("station_id").isNotNull())
    states = listings.select(*schemas.STATION_STATE.names, "_snapshot_date")
    return keep_latest(
        states, ["station_id", "_snapshot_date"], ["gbfs_station_id", *TRACKED_COLUMNS]
    )


def stations_current(staged: DataFrame) -> DataFrame:
    """Return the stations in the latest snapshot, excluding any listed only in earlier ones."""
    return deduplicate_daily_listings(get_latest_snapshot(staged, "_snapshot_date"))


def filter_operational_stations(current: DataFrame) -> DataFrame:
    """Return the ID and position of each station with positive capacity and valid coordinates."""
    operational = current.where(
        (F.col("capacity") > 0) & is_on_globe(*POSITION_COLUMNS)
    )
    return operational.select("station_id", *POSITION_COLUMNS)


def stations_from_trips(trips: DataFrame, only: Measured | None = None) -> DataFrame:
    """Return each station in `trips` with its latest attributes and first and last trip times.

    If given, `only` restricts the result to those station IDs.
    """
    events = explode_station_events(
        trips,
        station_name=("start_station_name", "end_station_name"),
        station_lat=("start_lat", "end_lat"),
        station_lng=("start_lng", "end_lng"),
        event_at=("started_at", "ended_at"),
    )
    if only is not None:
        events = semi_join(events, only, "station_id")
    # Aggregate instead of using a window, so busy stations are reduced map-side before the shuffle.
    recency_key = F.struct(
        F.col("event_at").isNull().alias("is_undated"),
        (-F.unix_micros("event_at")).alias("age"),
        *_DESCRIPTIVE_COLUMNS,
    )
    stations = events.groupBy("station_id").agg(
        F.min(recency_key).alias("newest"),
        F.min("event_at").alias("first_trip_at"),
        F.max("event_at").alias("last_trip_at"),
    )
    attribute_cols = (f"newest.{name}" for name in _DESCRIPTIVE_COLUMNS)
    return stations.select(
        "station_id", *attribute_cols, "first_trip_at", "last_trip_at"
    )


def snp_stations(
    staged: DataFrame,
    earlier: DataFrame | None = None,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Build the SCD Type 2 station history by applying staged snapshots to the `earlier` history.

    Pass `days` to avoid a scan when the snapshot dates are already known.
    """
    if days is None:
        days = collect_distinct_days(staged, "_snapshot_date")
    listings = _deduplicate_multi_day_listings(staged)
    return history.extend_history(
        earlier, listings, "_snapshot_date", days, "station_id", TRACKED_COLUMNS
    )


def _deduplicate_multi_day_listings(staged: DataFrame) -> DataFrame:
    """Return the same rows as `deduplicate_daily_listings`, shuffling only possible duplicates."""
    listings = staged.where(F.isnotnull("station_id"))
    key = F.struct("station_id", "_snapshot_date")
    possible_duplicates, unique_rows = BloomFilter(
        find_duplicate_hashes(listings, key)
    ).split(listings, short_hash(key))
    deduplicated = deduplicate_daily_listings(possible_duplicates)
    return unique_rows.select(deduplicated.columns).unionByName(deduplicated)


def merge_current_stations(versions: DataFrame, current: DataFrame) -> DataFrame:
    """Merge the current stations into a possibly inconsistent history, keeping all its rows."""
    return history.merge_snapshot(
        versions, current, "_snapshot_date", "station_id", TRACKED_COLUMNS
    )


def backdate_station_versions(versions: DataFrame) -> DataFrame:
    """The feed's versions, each station's first also covering the time before the feed began."""
    return history.backdate_first_versions(versions, "station_id")


def with_station_columns(
    df: DataFrame,
    stations: StationSource,
    station_cols: Sequence[str],
    prefixes: Sequence[str] = ("",),
) -> DataFrame:
    """Left-join `dim_stations` columns to a small report on each `<prefix>station_id` column."""
    report = materialize_with_stats(df)
    if callable(stations):
        station_ids = F.explode(
            F.array(*(f"{prefix}station_id" for prefix in prefixes))
        )
        stations = stations(report.select(station_ids.alias("station_id")))
    df = report.rows
    lookup = stations.select("station_id", *station_cols)
    for prefix in prefixes:
        prefixed_lookup = lookup.toDF(*(prefix + name for name in lookup.columns))
        df = df.join(prefixed_lookup, f"{prefix}station_id", "left")
    return df


def dim_stations(current: DataFrame, from_trips: DataFrame) -> DataFrame:
    """Combine current feed stations with all stations in trips, filling nulls from trip data."""
    feed_stations = current.withColumn("is_in_gbfs", F.lit(True))
    trip_stations = from_trips.withColumnsRenamed(
        {name: f"ridden_{name}" for name in _DESCRIPTIVE_COLUMNS}
    )
    merged_cols = {
        name: F.coalesce(name, f"ridden_{name}") for name in _DESCRIPTIVE_COLUMNS
    }
    merged_cols["is_in_gbfs"] = F.col("is_in_gbfs").isNotNull()
    stations = feed_stations.join(trip_stations, "station_id", "full").withColumns(
        merged_cols
    )
    return stations.select(schemas.DIM_STATIONS.names)


def dim_stations_history(versions: DataFrame, from_trips: DataFrame) -> DataFrame:
    """Build the dimension for point-in-time joins from feed versions and trip-only stations."""
    feed_versions = backdate_station_versions(versions).withColumn(
        "is_in_gbfs", F.lit(True)
    )
    trip_only_versions = build_trip_only_versions(from_trips, versions).withColumn(
        "is_in_gbfs", F.lit(False)
    )
    all_versions = feed_versions.unionByName(
        trip_only_versions, allowMissingColumns=True
    )
    return with_version_keys(all_versions).select(schemas.DIM_STATIONS_HISTORY.names)


def build_trip_only_versions(from_trips: DataFrame, versions: DataFrame) -> DataFrame:
    """Build one always-valid version for each station found in trips but not in any snapshot."""
    return from_trips.join(versions, "station_id", "left_anti").select(
        "station_id",
        *_DESCRIPTIVE_COLUMNS,
        history.min_valid_from().alias("valid_from"),
        history.max_valid_to().alias("valid_to"),
    )


def with_version_keys(versions: DataFrame) -> DataFrame:
    """Add `is_current` and a surrogate key that is stable across rebuilds of the dimension."""
    natural_key = F.concat(
        "station_id", F.lit("-"), format_utc(F.col("valid_from")), F.lit("+00")
    )
    return versions.withColumns(
        {"station_version_key": F.md5(natural_key), "is_current": history.is_open()}
    )
