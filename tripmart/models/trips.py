"""Deduplicate and enrich staged trip records to build the trip fact table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.functions import clock, geo, text
from tripmart.operators.joins import HotKeyConfig, join_lookup
from tripmart.operators.materialize import (
    Measured,
    prevent_filter_pushdown,
    materialize_with_stats,
    spill_to_parquet,
)
from tripmart.operators.ranking import keep_latest
from tripmart.operators.sieve import BloomFilter, find_duplicate_hashes, short_hash
from tripmart.session import run_concurrently

# Valid rider and bike types, as they appear in the source data.
MEMBER, CASUAL = RIDER_TYPES = ("member", "casual")
CLASSIC, ELECTRIC = BIKE_TYPES = ("classic_bike", "electric_bike")

ROUTE_KEY = ("start_station_id", "end_station_id")

# Keep each ride's record from the latest file. The source columns, in raw table order, break ties
# within a file, so the result is deterministic regardless of row order.
DEDUP_ORDER_COLUMNS = (
    "_batch_month",
    "_source_file",
    "rideable_type",
    "started_at_local",
    "ended_at_local",
    "start_station_name",
    "start_station_id",
    "end_station_name",
    "end_station_id",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
    "rider_type",
    "_loaded_at",
)


def trips_deduplicated(
    staged: DataFrame, known_before: DataFrame | None = None, read_once: bool = False
) -> DataFrame:
    """Return the latest record per ride, restoring lost trailing zeros in both station IDs.

    Records with a null ride ID are dropped. Known station IDs are collected from all staged
    records, including discarded ones. `known_before` adds the `known_station_ids` of other trips.
    See `deduplicate` for `read_once`.
    """
    return deduplicate(staged, known_before, read_once)[0]


def deduplicate(
    staged: DataFrame, known_before: DataFrame | None, read_once: bool = False
) -> tuple[DataFrame, int]:
    """Return the `trips_deduplicated` rows and the number of records with a null ride ID.

    The latest records are materialized to make repeated reads cheap. Rides with a short station ID
    are written to a separate partition, so that only they go through the repair joins.

    Set `read_once` if the result is consumed only once, such as for a table write. If the station
    IDs can also be broadcast, only possible duplicates are shuffled and materialized.
    """
    if read_once:
        key_counts = spill_to_parquet(_count_key_occurrences(staged, with_rides=True))
        station_ids = _materialize_station_ids(
            key_counts.where(F.isnull("hash")), known_before
        )
        if station_ids.fits_broadcast:
            repaired = repair_station_ids(
                latest_copies(staged, key_counts.where(F.isnotnull("hash"))),
                station_ids,
            )
        else:
            repaired = _repair_flagged_rides(
                _materialize_latest_records(staged), station_ids
            )
    else:
        rides, station_ids = run_concurrently(
            staged.sparkSession,
            lambda: _materialize_latest_records(staged),
            lambda: _materialize_station_ids(
                _count_key_occurrences(staged, with_rides=False), known_before
            ),
        )
        repaired = _repair_flagged_rides(rides, station_ids)
    return repaired, (station_ids.metrics["lacking"] or 0) // len(ROUTE_KEY)


def _count_key_occurrences(staged: DataFrame, with_rides: bool) -> DataFrame:
    """Count occurrences of station IDs and, if `with_rides`, duplicate ride ID hashes in one scan."""
    keys = [(F.col(column), F.lit(None).cast("long")) for column in ROUTE_KEY]
    if with_rides:
        keys.append((F.lit(None).cast("string"), short_hash("ride_id")))
    key_structs = (
        F.struct(station_id.alias("station_id"), ride_hash.alias("hash"))
        for station_id, ride_hash in keys
    )
    grouped = staged.select("ride_id", F.inline(F.array(*key_structs))).groupBy(
        "station_id", "hash"
    )
    key_counts = grouped.agg(
        F.count("*").alias("uses"), F.count_if(F.isnull("ride_id")).alias("lacking")
    )
    return key_counts.where(F.isnull("hash") | (F.col("uses") > 1))


def _materialize_station_ids(
    key_counts: DataFrame, known_before: DataFrame | None
) -> Measured:
    key_counts = key_counts.drop("hash")
    if known_before is not None:
        existing_ids = known_before.select(F.col("padded_id").alias("station_id"))
        grouped = key_counts.unionByName(
            existing_ids, allowMissingColumns=True
        ).groupBy("station_id")
        key_counts = grouped.agg(
            *(F.sum(name).alias(name) for name in ("uses", "lacking"))
        )
    return materialize_with_stats(key_counts, lacking=F.sum("lacking"))


def _materialize_latest_records(staged: DataFrame) -> DataFrame:
    start_is_short, end_is_short = (
        text.is_short_id(F.col(column)) for column in ROUTE_KEY
    )
    has_short_id = F.coalesce(start_is_short | end_is_short, F.lit(False))
    return spill_to_parquet(
        get_latest_records_single_scan(staged).withColumn("is_suspect", has_short_id),
        "is_suspect",
    )


def _repair_flagged_rides(rides: DataFrame, station_ids: Measured) -> DataFrame:
    repaired = repair_station_ids(rides.where("is_suspect"), station_ids)
    return rides.where("NOT is_suspect").unionByName(repaired).drop("is_suspect")


def latest_copies(staged: DataFrame, repeats: DataFrame | None = None) -> DataFrame:
    """Return the latest record for each non-null ride ID, shuffling only possible duplicates.

    To avoid a scan, pass a precomputed `find_duplicate_hashes` result for the ride IDs as `repeats`.
    """
    bloom_filter = BloomFilter(
        find_duplicate_hashes(staged, "ride_id") if repeats is None else repeats
    )
    possible_duplicates, unique_rows = bloom_filter.split(
        staged.where(F.isnotnull("ride_id")), short_hash("ride_id")
    )
    return (
        unique_rows
        if bloom_filter.is_empty
        else unique_rows.unionByName(
            spill_to_parquet(get_latest_records_single_scan(possible_duplicates))
        )
    )


def get_latest_records_single_scan(staged: DataFrame) -> DataFrame:
    """Return the same rows as `latest_copies` in one scan, at the cost of a full shuffle."""
    return keep_latest(
        staged.where(F.col("ride_id").isNotNull()), ["ride_id"], DEDUP_ORDER_COLUMNS
    )


def explode_station_ids(trips: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each trip into two `station_id` rows, one for its start and one for its end."""
    return trips.select(
        *passthrough_cols, F.explode(F.array(*ROUTE_KEY)).alias("station_id")
    )


def known_station_ids(trips: DataFrame) -> DataFrame:
    """Return each station ID in `trips` with a trailing zero (`padded_id`) and its `short_id`."""
    return build_padded_id_lookup(explode_station_ids(trips))


def build_padded_id_lookup(df: DataFrame) -> DataFrame:
    """Build a `short_id` to `padded_id` lookup from any DataFrame with a `station_id` column."""
    station_id = F.col("station_id")
    padded_ids = df.select(station_id).where(text.is_padded_id(station_id)).distinct()
    return padded_ids.select(
        text.unpad_station_id(station_id).alias("short_id"),
        station_id.alias("padded_id"),
    )


def repair_station_ids(trips: DataFrame, station_ids: Measured) -> DataFrame:
    """Pad a short station ID only if its padded form is known, since some short IDs are valid.

    `station_ids` holds every known `station_id` with its occurrence count in `uses`.
    """
    padded_ids = station_ids.where(text.is_padded_id(F.col("station_id")))
    id_lookup = padded_ids.select(
        text.unpad_station_id(F.col("station_id")).alias("short_id"), "station_id"
    )
    hot_key_config = HotKeyConfig(
        station_ids.rows.select("station_id", "uses"), ["ride_id"], times="uses"
    )
    for column in ROUTE_KEY:
        trips = join_lookup(
            trips,
            id_lookup,
            {column: "short_id"},
            {"station_id": "_padded"},
            hot=hot_key_config,
        )
        trips = trips.withColumn(column, F.coalesce("_padded", column)).drop("_padded")
    return trips


def duration_minutes() -> Column:
    """Return a staged trip's duration in minutes, with whole-second precision."""
    return clock.seconds_between(F.col("started_at"), F.col("ended_at")) / 60


def duration_seconds() -> Column:
    """Convert `duration_minutes` to integer seconds, so sums are exact and order-independent."""
    return F.rint(F.col("duration_minutes") * 60).cast("long")


def trips_enriched(trips: DataFrame) -> DataFrame:
    """Add duration, straight-line distance, flags and local date parts to each trip."""
    start_id, end_id = map(F.col, ROUTE_KEY)
    return trips.withColumn("duration_minutes", duration_minutes()).select(
        "ride_id",
        *ROUTE_KEY,
        "rideable_type",
        "rider_type",
        "start_station_name",
        "end_station_name",
        "start_lat",
        "start_lng",
        "end_lat",
        "end_lng",
        "duration_minutes",
        geo.distance_km("start_lat", "start_lng", "end_lat", "end_lng").alias(
            "distance_km"
        ),
        end_id.isNotNull().alias("has_end_station"),
        F.coalesce(start_id == end_id, F.lit(False)).alias("is_round_trip"),
        (F.col("duration_minutes") > clock.MINUTES_PER_DAY).alias("is_over_24h"),
        "is_dst_adjusted",
        F.col("started_at_local").cast("date").alias("started_date_local"),
        F.col("ended_at_local").cast("date").alias("ended_date_local"),
        F.hour("started_at_local").cast("long").alias("started_hour_local"),
        "started_at_local",
        "started_at",
        "ended_at_local",
        "ended_at",
        "_batch_month",
    )


def fct_trips(enriched: DataFrame) -> DataFrame:
    """Build the trip fact table. Station names and coordinates belong to the dimensions."""
    return enriched.select(schemas.FCT_TRIPS.names)


def start_month() -> Column:
    """Truncate a trip's local start date to the month, aliased as `month_start_date`."""
    return F.trunc("started_date_local", "month").alias("month_start_date")


def filter_docked_trips(trips: DataFrame) -> DataFrame:
    """Return trips that both start and end at a station."""
    return trips.where(
        F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull()
    )


def filter_one_way_trips(trips: DataFrame) -> DataFrame:
    """Return trips that start and end at different stations."""
    return trips.where(F.col("start_station_id") != F.col("end_station_id"))


def filter_valid_duration_trips(
    trips: DataFrame, shortest_seconds: int = 1
) -> DataFrame:
    """Return trips with a duration between `shortest_seconds` and 24 hours, inclusive."""
    has_valid_duration = F.col("duration_minutes").between(
        shortest_seconds / 60, clock.MINUTES_PER_DAY
    )
    return prevent_filter_pushdown(trips, "duration_minutes").where(has_valid_duration)


def explode_station_events(
    trips: DataFrame, *passthrough_cols: str, **column_pairs: tuple[str, str]
) -> DataFrame:
    """Explode each trip into a departure event and an arrival event in a single scan.

    Each event has `station_id`, `is_arrival`, the `passthrough_cols`, and one column per entry in
    `column_pairs`, which maps an output name to its (departure, arrival) source columns. An event
    with a null station ID is dropped without affecting the trip's other event.
    """
    column_pairs = {"station_id": ROUTE_KEY, **column_pairs}

    def build_event(is_arrival: bool) -> Column:
        fields = (
            F.col(source_cols[is_arrival]).alias(name)
            for name, source_cols in column_pairs.items()
        )
        return F.struct(*fields, F.lit(is_arrival).alias("is_arrival"))

    events = trips.select(
        *passthrough_cols, F.inline(F.array(build_event(False), build_event(True)))
    )
    return events.where(F.col("station_id").isNotNull())
