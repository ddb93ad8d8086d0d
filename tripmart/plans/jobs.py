"""Scheduler entry points: initial build, monthly and daily runs, reload and deployment.

Each job can be safely interrupted and restarted at any point. Jobs must not run concurrently.
"""

import logging
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import date, timedelta

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tripmart.models.dates import dim_date
from tripmart.operators.periods import next_month_start
from tripmart.plans import loads
from tripmart.plans.build import BuildReport, build_models
from tripmart.plans.catalog import MODELS, with_downstream
from tripmart.plans.incremental import update_station_history
from tripmart.plans.loads import LoadReport
from tripmart.plans.warehouse import RAW_CONTRACTS, Warehouse
from tripmart.sources.exports import get_export_path
from tripmart.sources.landing import (
    read_archives_for_month,
    read_feeds_after,
    read_landed,
)
from tripmart.storage.table import Table

logger = logging.getLogger(__name__)

TRIP_TABLES = ("trips_deduplicated", "fct_trips")


def build_warehouse(
    spark: SparkSession, raw_folder: str, warehouse_folder: str, gated: bool = False
) -> BuildReport:
    """Build all models from the exported raw tables, which are read in place from then on.

    By default, failed checks are only recorded. If `gated` is set, models downstream of a failure
    are skipped and `BuildFailed` is raised. Existing station history is preserved.
    """
    warehouse = Warehouse(spark, warehouse_folder)
    for name in RAW_CONTRACTS:
        warehouse.raw_table(name).adopt(get_export_path(raw_folder, name))
    report = build_models(warehouse, MODELS, full_refresh=True, gated=gated)
    for name in RAW_CONTRACTS:
        warehouse.mark_built(name)
    return report


def next_batch_month(raw_trips: Table) -> date | None:
    """Return the month after the latest one loaded, ignoring gaps, or None for an empty table."""
    watermark = raw_trips.high_water_mark()
    return watermark and next_month_start(watermark)


def update_trip_tables(warehouse: Warehouse) -> None:
    """Incrementally update the deduplicated trips, then the trip fact table.

    Both are fully rebuilt if a full refresh requested by a reload is still pending.
    """
    with _pending_full_refresh(warehouse) as full_refresh:
        for name in TRIP_TABLES:
            warehouse.refresh(name, full_refresh)


def update_trip_models(warehouse: Warehouse, gated: bool = False) -> BuildReport:
    """Update both trip tables, rebuild all other models except `dim_date`, and run all checks."""
    with _pending_full_refresh(warehouse) as full_refresh:
        report = build_models(
            warehouse, MODELS, full_refresh, gated, already_built=["dim_date"]
        )
    warehouse.mark_built("raw_trips")
    return report


def update_station_models(warehouse: Warehouse, gated: bool = False) -> BuildReport:
    """Update the station history, and rebuild and check models downstream of the station feed."""
    report = build_models(warehouse, with_downstream(["stg_stations"]), gated=gated)
    warehouse.mark_built("raw_stations")
    return report


@contextmanager
def _pending_full_refresh(warehouse: Warehouse) -> Iterator[bool]:
    refresh_journal = warehouse.journal("full_refresh")
    yield (is_pending := refresh_journal.latest().get("is_due", False))
    if is_pending:
        refresh_journal.append({"is_due": False})


def _extend_calendar(warehouse: Warehouse, today: date | None) -> None:
    date_table = warehouse.table("dim_date")
    if today:
        date_table.overwrite(dim_date(warehouse.spark, today))
    elif not date_table.version:
        warehouse.refresh("dim_date")


def run_monthly_trips(
    spark: SparkSession,
    landing: str,
    warehouse_folder: str,
    today: date | None = None,
    first_month: date | None = None,
    gated: bool = False,
) -> LoadReport:
    """Load consecutive months until one is unpublished or rejected, and update the models.

    Both trip tables are updated after each month. Fully rebuilt tables are built once at the end,
    since each rebuild would overwrite the previous one. `dim_date` is extended if `today` is given.
    A warehouse with no trips starts at `first_month`. A `gated` run builds and checks all models
    after each month and fails the same way as `build_warehouse`. The next run then retries.
    """
    warehouse = Warehouse(spark, warehouse_folder)
    raw_trips = warehouse.raw_table("raw_trips")

    def process_loaded_trips() -> None:
        if gated:
            _extend_calendar(warehouse, today)
            update_trip_models(warehouse, gated)
        else:
            update_trip_tables(warehouse)

    if warehouse.has_unbuilt_load("raw_trips"):
        process_loaded_trips()
    report = LoadReport({}, {})
    while month := next_batch_month(raw_trips) or first_month:
        month_report = loads.load_trip_archives(
            read_archives_for_month(spark, landing, month), raw_trips
        )
        report = LoadReport(report.loaded | month_report.loaded, month_report.rejected)
        if not month_report.loaded.get(month):
            break
        process_loaded_trips()

    if warehouse.has_unbuilt_load("raw_trips"):
        _extend_calendar(warehouse, today)
        build_models(warehouse, MODELS, already_built=(*TRIP_TABLES, "dim_date"))
        warehouse.mark_built("raw_trips")
    return report


def run_daily_stations(
    spark: SparkSession,
    landing: str,
    warehouse_folder: str,
    refetch: bool = False,
    gated: bool = False,
) -> LoadReport:
    """Load station feeds newer than the last loaded day and update the downstream models.

    With `refetch`, the last day is also reloaded and its history changes are reapplied. This picks
    up areas that arrived after an earlier run. See `build_warehouse` for `gated`.

    Trips are not scanned: the dimensions and the report reuse stored trip-derived tables.
    """
    warehouse = Warehouse(spark, warehouse_folder)
    raw_stations = warehouse.raw_table("raw_stations")
    refetch_journal = warehouse.journal("refetch")
    watermark = raw_stations.high_water_mark()
    if refetch and watermark:
        refetch_journal.append(
            {"day": refetch_journal.latest().get("day") or watermark.isoformat()}
        )
        watermark -= timedelta(days=1)
    feeds_df = read_feeds_after(spark, landing, watermark)
    report = loads.load_station_feeds(
        feeds_df, raw_stations, warehouse.rejected_feeds()
    )

    if warehouse.has_unbuilt_load("raw_stations"):
        if pending_day := refetch_journal.latest().get("day"):
            history_table = warehouse.table("snp_stations")
            refetch_date = date.fromisoformat(pending_day)
            earlier_df = warehouse["stg_stations"].where(
                F.col("_snapshot_date") < refetch_date
            )
            update_station_history(history_table, earlier_df, redo_from=refetch_date)
            refetch_journal.append({"day": None})
        update_station_models(warehouse, gated)
    return report


def reload_months(
    spark: SparkSession, landing: str, warehouse_folder: str
) -> LoadReport:
    """Overwrite the republished months, then fully refresh both trip tables.

    An incremental run would skip those months. The other tables are updated by the next monthly
    run, which detects that the raw table has changed.
    """
    warehouse = Warehouse(spark, warehouse_folder)
    files_df = read_landed(spark, landing, "trip_csv_files")
    warehouse.journal("full_refresh").append({"is_due": True})
    report = loads.load_trip_csv_files(files_df, warehouse.raw_table("raw_trips"))
    update_trip_tables(warehouse)
    return report


def deploy(
    spark: SparkSession,
    warehouse_folder: str,
    release: str,
    changed_models: Collection[str],
    full_refresh: bool = False,
    gated: bool = False,
) -> BuildReport:
    """Rebuild and check changed and downstream models, unless this repeats the latest deployment.

    Set `full_refresh` when the logic or schema of an incremental table has changed. A deployment is
    recorded only on completion, so one that was interrupted, or that is `gated` and failed a check,
    can be rerun. To roll back, deploy an older `release`.
    """
    warehouse = Warehouse(spark, warehouse_folder)
    deployment_journal = warehouse.journal("deployments")
    model_names = with_downstream(changed_models)
    record = {"release": release, "models": model_names, "full_refresh": full_refresh}
    if record == deployment_journal.latest():
        logger.info("Release %s is already deployed", release)
        return BuildReport({})
    report = build_models(warehouse, model_names, full_refresh, gated)
    deployment_journal.append(record)
    return report
