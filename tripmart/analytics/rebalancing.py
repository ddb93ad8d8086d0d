"""Rebalancing plans that move bikes from surplus stations to deficit stations."""

from collections.abc import Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.analytics import touring
from tripmart.functions.geo import cartesian_m
from tripmart.models.stations import POSITION_COLUMNS, filter_operational_stations
from tripmart.operators.combine import union_all
from tripmart.operators.matching import allocate_greedily, assign_queue_positions
from tripmart.operators.materialize import checkpoint, spill_to_parquet
from tripmart.operators.spatial import join_within_radius
from tripmart.schemas import DATE, DOUBLE, LONG, STRING, columns

# Pickle the module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(touring)

_STOP = columns(station_id=STRING, excess=LONG, x=DOUBLE, y=DOUBLE, z=DOUBLE)
_VISIT = columns(
    date_day=DATE,
    tour_id=STRING,
    station_id=STRING,
    stop_number=LONG,
    bikes=LONG,
    truck_load=LONG,
    leg_m=LONG,
)

# Each of the three axes splits a nearby pair in at most one grid, so four ensure a shared cell.
_EXTRA_GRID_OFFSETS = (0.25, 0.5, 0.75)

# Grid cell width for each allocation pass, in multiples of the search radius.
_AREA_RADII = (16, 32, 64, 128)

# Partitioning of each cell's queues: steps per strip, and station hash buckets per step.
_STRIP_STEPS, _STEP_LOTS = 256, 32


def weekly_moves(
    daily: DataFrame, stations: DataFrame, radius_m: int = 1000
) -> DataFrame:
    """Plan weekly moves from surplus to nearby deficit stations, matching nearest pairs first.

    The spatial join runs once, on sites (distinct coordinates). This avoids a cross join of
    stations even when much of the feed shares the same placeholder coordinates.
    """
    coords = F.array(*(F.col(axis) + 0.0 for axis in POSITION_COLUMNS))
    operational = checkpoint(
        filter_operational_stations(stations).withColumn("site", coords)
    )
    sites = operational.select("site", *POSITION_COLUMNS).distinct()
    from_cols = ("from_lat", "from_lng")
    to_cols = ("to_lat", "to_lng")
    pairs = join_within_radius(
        sites.toDF("site", *from_cols),
        sites.toDF("to_site", *to_cols),
        from_cols,
        to_cols,
        radius_m,
    )
    edges = spill_to_parquet(
        pairs.select("site", "to_site", F.col("distance_m").alias("distance"))
    )

    def get_cell_id(pass_index: int) -> Column:
        # Few stations remain unmatched after each pass, so later passes can use larger cells.
        width = _AREA_RADII[min(pass_index, len(_AREA_RADII) - 1)] * (radius_m + 1)
        offset = (0.0, *_EXTRA_GRID_OFFSETS)[pass_index % 4]
        axes = cartesian_m(F.col("site")[0], F.col("site")[1])
        return F.xxhash64(*(F.floor(axis / width + offset) for axis in axes))

    by_week = daily.groupBy(F.trunc("date_day", "week").alias("group"), "station_id")
    balances = by_week.agg(F.sum("net_flow").alias("balance")).join(
        operational, "station_id"
    )
    members = balances.withColumnRenamed("station_id", "member")
    return allocate_greedily(members, edges, get_cell_id).toDF(
        "week_start_date", "from_station_id", "to_station_id", "bikes_cnt", "distance_m"
    )


def truck_tours(
    daily: DataFrame,
    stations: DataFrame,
    truck_capacity: int = 25,
    bikes_per_tour: int = 75,
    cell_widths_m: Sequence[int] = (3_000, 12_000, 48_000),
) -> DataFrame:
    """Plan truck tours that offset daily net flows at operational stations, with one row per stop.

    A truck starts and ends empty, never exceeds `truck_capacity` and moves at most `bikes_per_tour`
    bikes. Tours are planned within progressively larger grid cells until no surplus lies within a
    quarter of the largest cell width of a deficit. Any remaining imbalance is reported as
    `unserved_bikes` on a row with a null `tour_id`. For each station, pickups minus drop-offs plus
    `unserved_bikes` always equals its net flow.
    """
    if min(truck_capacity, bikes_per_tour) < 1:
        raise ValueError("A truck must be able to carry at least one bike")
    axes = (
        axis.alias(name)
        for axis, name in zip(cartesian_m(*POSITION_COLUMNS), "xyz", strict=True)
    )
    locations = filter_operational_stations(stations).select("station_id", *axes)
    imbalances = daily.where(F.col("net_flow") != 0).withColumnRenamed(
        "net_flow", "excess"
    )
    pending = checkpoint(
        imbalances.join(locations, "station_id").select("date_day", *_STOP.names)
    )

    grids = [(width, 0.0) for width in cell_widths_m]
    grids += [(cell_widths_m[-1], offset) for offset in _EXTRA_GRID_OFFSETS]
    matched = []
    for grid_id, (width, offset) in enumerate(grids, start=1):
        queues = spill_to_parquet(_queue_by_area(pending, width, offset))
        matched.append(
            queues.where(F.col("served") > 0).withColumn("grid", F.lit(str(grid_id)))
        )
        unserved = queues.where(F.col("rest") != 0).withColumn("excess", F.col("rest"))
        pending = unserved.select(pending.columns)

    order_stops = partial(touring.order_stops, capacity=truck_capacity)
    visits = _assign_to_trucks(union_all(matched), bikes_per_tour).mapInArrow(
        order_stops, _VISIT
    )
    return union_all([visits, pending]).select(
        "date_day",
        "tour_id",
        "stop_number",
        "station_id",
        F.greatest("bikes", F.lit(0)).alias("bikes_picked_up"),
        F.greatest(-F.col("bikes"), F.lit(0)).alias("bikes_dropped_off"),
        "truck_load",
        "leg_m",
        F.zeroifnull("excess").alias("unserved_bikes"),
    )


def _queue_by_area(stops: DataFrame, width_m: int, offset: float) -> DataFrame:
    """Build surplus and deficit queues per grid cell, traversing its strips in serpentine order."""
    cell_id = F.xxhash64(*(F.floor(F.col(axis) / width_m + offset) for axis in "xyz"))
    strip = F.floor(F.col("x") / (width_m / 4))
    step = F.floor(F.col("z") / (width_m / _STRIP_STEPS)) * (1 - 2 * F.pmod(strip, 2))
    buckets = {
        "strip": strip,
        "step": step,
        "lot": F.pmod(F.xxhash64("station_id"), _STEP_LOTS),
    }
    bucketed = stops.withColumns({"cube": cell_id, **buckets})
    queues = assign_queue_positions(
        bucketed, ["date_day", "cube"], list(buckets), "station_id", "excess"
    )
    return queues.drop("cube", *buckets).withColumnRenamed("leader", "area")


def _assign_to_trucks(queues: DataFrame, bikes_per_tour: int) -> DataFrame:
    """Assign each truck the same range of both queues, splitting large imbalances across trucks."""
    start = F.col("first")
    end = F.col("first") + F.col("served")
    truck_ids = F.sequence(
        F.floor(start / bikes_per_tour), F.floor((end - 1) / bikes_per_tour)
    )
    truck_start = F.col("truck") * bikes_per_tour
    bike_count = F.least(end, truck_start + bikes_per_tour) - F.greatest(
        start, truck_start
    )
    tour_id = F.concat_ws(
        "/", "date_day", "grid", "area", (F.col("truck") + 1).cast("string")
    )
    signed_count = F.when(F.col("excess") > 0, bike_count).otherwise(-bike_count)
    assigned = queues.withColumn("truck", F.explode(truck_ids)).withColumn(
        "excess", signed_count
    )
    stops = F.sort_array(F.collect_list(F.struct(*_STOP.names)))
    return assigned.groupBy("date_day", tour_id.alias("tour_id")).agg(
        stops.alias("stops")
    )
