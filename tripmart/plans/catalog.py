"""Catalog of the fourteen models, with their dependencies and materialization settings."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tripmart import schemas
from tripmart.models import dates, reports, staging, stations, trips
from tripmart.plans import incremental
from tripmart.storage.contract import Contract


@dataclass(frozen=True)
class Model:
    """A named relation, computed by applying `define` to its `inputs`.

    A model without a `contract` is a view. A table is fully rebuilt unless `advance` provides an
    incremental update function. If `keeps_history` is set, it is updated incrementally even in a
    full refresh, because its source snapshots cannot be fetched again. A gated build also waits for
    the checks of the models in `vouched_by`.
    """

    name: str
    define: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    contract: Contract | None = None
    advance: Callable[..., None] | None = None
    keeps_history: bool = False
    vouched_by: tuple[str, ...] = ()

    @property
    def upstream(self) -> tuple[str, ...]:
        """The models and raw tables that this model directly depends on."""
        return self.inputs + self.vouched_by


_STATION_DAY_KEY = ("station_id", "date_day")

# Topological order: every model is listed after its dependencies.
_MODELS_IN_BUILD_ORDER = (
    Model("stg_trips", staging.stg_trips, ("raw_trips",)),
    Model("stg_stations", staging.stg_stations, ("raw_stations",)),
    Model(
        "dim_date",
        dates.dim_date_at_last_load,
        ("raw_trips",),
        Contract(schemas.DIM_DATE, not_null=("date_day",)),
    ),
    Model(
        "trips_deduplicated",
        trips.trips_deduplicated,
        ("stg_trips",),
        Contract(
            schemas.STAGED_TRIPS,
            partition_by="_batch_month",
            cluster_by=("start_station_id", "started_at_local", "ride_id"),
        ),
        advance=incremental.update_deduplicated_trips,
    ),
    Model("trips_enriched", trips.trips_enriched, ("trips_deduplicated",)),
    Model("stations_current", stations.stations_current, ("stg_stations",)),
    Model(
        "stations_from_trips",
        stations.stations_from_trips,
        ("trips_deduplicated",),
        Contract(schemas.STATIONS_FROM_TRIPS),
    ),
    Model(
        "snp_stations",
        stations.snp_stations,
        ("stg_stations",),
        Contract(schemas.STATION_VERSIONS),
        advance=incremental.update_station_history,
        keeps_history=True,
        vouched_by=("stations_current",),
    ),
    Model(
        "dim_stations",
        stations.dim_stations,
        ("stations_current", "stations_from_trips"),
        Contract(schemas.DIM_STATIONS, not_null=("station_id",)),
    ),
    Model(
        "dim_stations_history",
        stations.dim_stations_history,
        ("snp_stations", "stations_from_trips"),
        Contract(schemas.DIM_STATIONS_HISTORY, not_null=("station_version_key",)),
    ),
    Model(
        "fct_trips",
        trips.fct_trips,
        ("trips_enriched",),
        Contract(
            schemas.FCT_TRIPS,
            not_null=("ride_id",),
            partition_by="_batch_month",
            cluster_by=("started_date_local", "start_station_id", "ride_id"),
        ),
        advance=incremental.update_trip_fact,
    ),
    Model(
        "fct_station_daily",
        reports.fct_station_daily,
        ("trips_enriched",),
        # The station report inherits this sort order, which helps compress names and coordinates.
        Contract(
            schemas.FCT_STATION_DAILY,
            not_null=_STATION_DAY_KEY,
            sort_by=_STATION_DAY_KEY,
        ),
    ),
    Model(
        "rpt_trips_hourly",
        reports.rpt_trips_hourly,
        ("fct_trips", "dim_date"),
        Contract(schemas.RPT_TRIPS_HOURLY, not_null=("date_day",)),
    ),
    Model(
        "rpt_station_daily",
        reports.rpt_station_daily,
        ("fct_station_daily", "dim_stations", "dim_date"),
        Contract(schemas.RPT_STATION_DAILY, not_null=_STATION_DAY_KEY),
    ),
)

MODELS = {model.name: model for model in _MODELS_IN_BUILD_ORDER}


def with_downstream(model_names: Iterable[str]) -> list[str]:
    """Return the given models and their direct and transitive dependents, in build order."""
    affected = set(model_names)
    if unknown := affected - MODELS.keys():
        raise ValueError(f"Unknown models: {', '.join(sorted(unknown))}")
    for model in MODELS.values():
        if affected.intersection(model.upstream):
            affected.add(model.name)
    return [name for name in MODELS if name in affected]
