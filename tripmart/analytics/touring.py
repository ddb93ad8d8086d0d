"""Greedy nearest-neighbour routing of short rebalancing tours, vectorized across trucks.

This module has no package imports, so it can be shipped to the executors on its own.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def order_stops(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    """Expand rows of `date_day`, `tour_id` and `stops` into one row per visit.

    The `excess` of a tour's stops must sum to 0. Each truck starts empty at the stop with the
    largest surplus and always drives to the nearest stop where it can load or unload.
    """
    for tours in batches:
        if tours.num_rows:
            yield _build_visits(tours, capacity)


def _build_visits(tours: pa.RecordBatch, capacity: int) -> pa.RecordBatch:
    sizes = tours["stops"].value_lengths().to_numpy()
    stops = tours["stops"].flatten()
    stop_mask = np.arange(sizes.max()) < sizes[:, None]

    def to_padded_matrix(field: str) -> np.ndarray:
        values = stops.field(field).to_numpy()
        matrix = np.zeros(stop_mask.shape, values.dtype)
        matrix[stop_mask] = values
        return matrix

    axes = [to_padded_matrix(axis) for axis in "xyz"]
    excess = to_padded_matrix("excess")
    load = np.zeros(tours.num_rows, np.int64)
    current_stop = excess.argmax(axis=1)
    trucks = np.arange(tours.num_rows)
    visits = []
    while trucks.size:
        movable = excess[trucks].clip(
            -load[trucks, None], capacity - load[trucks, None]
        )
        dist_sq = sum(
            (axis[trucks] - axis[trucks, current_stop[trucks], None]) ** 2
            for axis in axes
        )
        current_stop[trucks] = nearest = np.where(movable != 0, dist_sq, np.inf).argmin(
            axis=1
        )
        row_idx = np.arange(trucks.size)
        bikes = movable[row_idx, nearest]
        leg_m = np.rint(dist_sq[row_idx, nearest] ** 0.5).astype(np.int64)
        excess[trucks, nearest] -= bikes
        load[trucks] += bikes
        stop_number = np.full_like(bikes, len(visits) + 1)
        visits.append(
            np.stack([trucks, nearest, stop_number, bikes, load[trucks], leg_m])
        )
        trucks = trucks[excess[trucks].any(axis=1)]

    truck, stop, stop_number, bikes, load_after, leg_m = np.concatenate(visits, axis=1)
    return pa.record_batch(
        {
            "date_day": tours["date_day"].take(truck),
            "tour_id": tours["tour_id"].take(truck),
            "station_id": stops.field("station_id").take(
                (sizes.cumsum() - sizes)[truck] + stop
            ),
            "stop_number": stop_number,
            "bikes": bikes,
            "truck_load": load_after,
            "leg_m": leg_m,
        }
    )
