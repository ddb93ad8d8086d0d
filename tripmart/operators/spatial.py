"""Spatial joins by distance."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions import geo
from tripmart.operators.joins import join_lookup
from tripmart.operators.materialize import (
    prevent_filter_pushdown,
    materialize_with_stats,
)

# A grid cell's three indices are packed into one integer, which limits how small a cell can be.
_AXIS_STRIDES = (1 << 42, 1 << 21, 1)
_MIN_CELL_SIZE_M = 10


def join_within_radius(
    points_df: DataFrame,
    places_df: DataFrame,
    point_coords: tuple[str, str],
    place_coords: tuple[str, str],
    radius_m: int,
) -> DataFrame:
    """Join each point to every place whose rounded `distance_m` from it is at most `radius_m`.

    Coordinates are (latitude, longitude) column pairs, and the inputs must not share column names.
    The join uses a 3D grid with cells twice as wide as the radius, so each place is compared only
    with the points in eight cells. Unlike a latitude/longitude grid, this needs no special handling
    at the poles or the antimeridian. The cost per point depends on place density, not place count.
    """
    cell_size_m = max(2 * (radius_m + 1), _MIN_CELL_SIZE_M)
    cell_offsets = [
        sum(axis_offsets)
        for axis_offsets in product(*((0, stride) for stride in _AXIS_STRIDES))
    ]
    base_cells_df = places_df.withColumn(
        "_first_cube", _grid_cell_id(place_coords, cell_size_m, shift=-0.5)
    )
    place_cells_df = base_cells_df.withColumn(
        "_step", F.explode(F.lit(cell_offsets))
    ).select(*places_df.columns, (F.col("_first_cube") + F.col("_step")).alias("_cube"))
    point_cells_df = points_df.withColumn(
        "_cube", _grid_cell_id(point_coords, cell_size_m)
    )
    distance = geo.distance_m(*point_coords, *place_coords).alias("distance_m")
    place_cols = {name: name for name in places_df.columns}
    candidates_df = join_lookup(
        point_cells_df,
        materialize_with_stats(place_cells_df),
        {"_cube": "_cube"},
        place_cols,
        "inner",
    )
    pairs_df = candidates_df.select(*points_df.columns, *place_cols, distance)
    return prevent_filter_pushdown(pairs_df, "distance_m").where(
        F.col("distance_m") <= radius_m
    )


def _grid_cell_id(
    coords: tuple[str, str], cell_size_m: int, shift: float = 0.0
) -> Column:
    axes = zip(geo.cartesian_m(*coords), _AXIS_STRIDES, strict=True)
    return sum(
        F.floor(coord_m / cell_size_m + shift) * stride for coord_m, stride in axes
    )
