"""Approximate non-additive metrics, computed with fixed-size sketches."""

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.models.trips import (
    ROUTE_KEY,
    filter_docked_trips,
    start_month,
    filter_valid_duration_trips,
)
from tripmart.operators.materialize import materialize_with_stats
from tripmart.operators.periods import filter_since
from tripmart.schemas import BINARY, DATE, LONG, columns
from tripmart.storage.contract import Contract
from tripmart.storage.table import Table

BATCH_SKETCHES = Contract(
    columns(_batch_month=DATE, rows_cnt=LONG, rides=BINARY, routes=BINARY),
    partition_by="_batch_month",
)

# HyperLogLog precisions (log2 of the bucket count). Standard errors are about 0.4% and 1.6%.
_BATCH_PRECISION = 16
_STATION_PRECISION = 12

# A quantile's rank error is at most the group's row count divided by this value.
_QUANTILE_ACCURACY = 5_000

# Per-task frequent-route sketches are merged into this many groups before their counts are summed.
_MERGE_GROUPS = 256


def duration_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 trip duration per month and rider type."""
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "duration_minutes", [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    grouped = filter_valid_duration_trips(trips, shortest_seconds=0).groupBy(
        start_month(), "rider_type"
    )
    return grouped.agg(
        F.count("*").alias("trips_cnt"),
        *(
            quantiles[index].alias(f"p{pct}_minutes")
            for index, pct in enumerate(percentiles)
        ),
    )


def station_reach(trips: DataFrame) -> DataFrame:
    """Estimate the number of distinct destinations per start station."""
    # HLL sketches ignore empty strings, which are valid station IDs, so hash the ID first.
    destination_sketch = F.hll_sketch_agg(
        F.xxhash64("end_station_id"), _STATION_PRECISION
    )
    grouped = filter_docked_trips(trips).groupBy("start_station_id")
    return grouped.agg(
        F.count("*").alias("trips_cnt"),
        F.hll_sketch_estimate(destination_sketch).alias("destinations_est"),
    )


def batch_sketches(raw_trips: DataFrame) -> DataFrame:
    """Build one `BATCH_SKETCHES` row per batch, with mergeable HLL sketches of rides and routes."""
    start_id, end_id = map(F.col, ROUTE_KEY)
    ride_hash = F.when(F.col("ride_id").isNotNull(), F.xxhash64("ride_id"))
    route_hash = F.when(
        start_id.isNotNull() & end_id.isNotNull(), F.xxhash64(start_id, end_id)
    )
    return raw_trips.groupBy("_batch_month").agg(
        F.count("*").alias("rows_cnt"),
        F.hll_sketch_agg(ride_hash, _BATCH_PRECISION).alias("rides"),
        F.hll_sketch_agg(route_hash, _BATCH_PRECISION).alias("routes"),
    )


def update_sketches(sketch_table: Table, raw_trips: DataFrame) -> None:
    """Rebuild sketches for batches at or after the high-water mark, without reading older trips."""
    pending = filter_since(raw_trips, "_batch_month", sketch_table.high_water_mark())
    sketch_table.replace_partitions(batch_sketches(pending))


def distinct_to_date(sketches: DataFrame) -> DataFrame:
    """Estimate per-batch and cumulative distinct rides and routes from stored monthly sketches."""
    window = Window.orderBy("_batch_month").rowsBetween(Window.unboundedPreceding, 0)
    sketch_cols = ("rides", "routes")
    merged = {name: F.hll_union_agg(name).over(window) for name in sketch_cols}
    return sketches.select(
        "_batch_month",
        "rows_cnt",
        *(F.hll_sketch_estimate(name).alias(f"{name}_est") for name in sketch_cols),
        *(
            F.hll_sketch_estimate(merged[name]).alias(f"{name}_to_date_est")
            for name in sketch_cols
        ),
    )


def heavy_routes(trips: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return every route with at least `min_share` of all trips, and none below half that share.

    Frequent-items sketches find the heavy hitters in one pass, without shuffling the long tail of
    routes. The sketches are sized to keep the absolute error in a route's share below
    `min_share / 4`, and the cutoff is the midpoint of the two bounds.
    """
    max_items = F.lit(ceil(20 / min_share))
    start_id, end_id = map(F.col, ROUTE_KEY)
    # The sketch takes a single string, so length-prefix the start ID to split the key again later.
    routes = filter_docked_trips(trips).select(
        F.concat(F.length(start_id).cast("string"), F.lit(":"), start_id, end_id).alias(
            "route"
        ),
        (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
    )
    top_k = F.call_function("approx_top_k", F.col("route"), max_items, max_items)
    aggregated = routes.groupBy("merge_group").agg(
        top_k.alias("frequent"), F.count("*").alias("trips")
    )
    exploded = aggregated.select(
        "trips", F.posexplode("frequent").alias("position", "entry")
    )
    candidates = materialize_with_stats(
        exploded.select(
            "trips", "position", F.col("entry.item").alias("route"), "entry.count"
        ),
        total=F.sum(F.when(F.col("position") == 0, F.col("trips"))),
    )
    total_trips = candidates.metrics["total"] or 0
    route_counts = candidates.rows.groupBy("route").agg(
        F.sum("count").alias("trips_est")
    )

    start_id_length = F.substring_index("route", ":", 1).cast("int")
    concatenated_ids = F.substr("route", F.instr("route", ":") + 1)
    return route_counts.where(
        F.col("trips_est") >= 0.75 * min_share * total_trips
    ).select(
        F.left(concatenated_ids, start_id_length).alias("start_station_id"),
        F.substr(concatenated_ids, start_id_length + 1).alias("end_station_id"),
        "trips_est",
        F.lit(total_trips).cast("long").alias("total_trips_cnt"),
    )
