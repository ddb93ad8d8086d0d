"""Trial runs of the jobs. Each reads from a data folder and writes to a scratch warehouse."""

from collections.abc import Callable, Iterable, Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.models.stations import merge_current_stations
from tripmart.models.trips import latest_copies
from tripmart.operators.combine import union_all
from tripmart.operators.history import with_text_bounds
from tripmart.operators.literals import create_literal_df
from tripmart.operators.periods import collect_distinct_days
from tripmart.plans import jobs, loads
from tripmart.plans.build import BuildFailed, BuildReport
from tripmart.plans.catalog import MODELS
from tripmart.plans.incremental import update_deduplicated_trips
from tripmart.plans.live import LiveModels
from tripmart.plans.trial import evaluate_model_changes
from tripmart.plans.warehouse import RAW_CONTRACTS, Warehouse, create_scratch_warehouse
from tripmart.quality.quarantine import filter_valid_rows, quarantine_invalid_rows
from tripmart.schemas import LONG, STRING, columns
from tripmart.session import run_concurrently
from tripmart.sources.exports import get_export_path, read_export
from tripmart.sources.landing import read_archives_for_month, read_feeds_after
from tripmart.sources.station_feed import parse_station_feeds, snapshot_date
from tripmart.storage.scratch import new_scratch_path

_MODEL_STATUS_SCHEMA = columns(
    run_name=STRING, model_name=STRING, status=STRING, failed_checks_cnt=LONG
)
_RUN_STATUS_SCHEMA = columns(
    run_number=LONG,
    model_name=STRING,
    status=STRING,
    failed_checks_cnt=LONG,
    rows_cnt=LONG,
)


def warehouse_full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's row count after an initial build."""
    return _build_initial_warehouse(spark, data_dir).inventory()


def monthly_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demand report after an initial build and a monthly run on the landed archives."""
    warehouse = _build_initial_warehouse(spark, data_dir)
    jobs.run_monthly_trips(spark, data_dir, warehouse.folder)
    return warehouse["rpt_trips_hourly"]


def daily_stations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `dim_stations_history` after an initial build and a daily run on the landed feeds."""
    warehouse = _build_initial_warehouse(spark, data_dir)
    jobs.run_daily_stations(spark, data_dir, warehouse.folder)
    return with_text_bounds(warehouse["dim_stations_history"])


def rebuild_changed_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which models are rebuilt after changing a stored model, and after changing a view."""
    warehouse = _build_initial_warehouse(spark, data_dir)

    def deploy_model(model_name: str, full_refresh: bool) -> DataFrame:
        report = jobs.deploy(
            spark, warehouse.folder, f"new {model_name}", [model_name], full_refresh
        )
        is_rebuilt = F.col("model_name").isin(*report.outcomes).alias("is_rebuilt")
        changed_model = F.lit(model_name).alias("changed_model")
        return warehouse.inventory().select(
            changed_model, "model_name", is_rebuilt, "rows_cnt"
        )

    return deploy_model("stations_from_trips", False).unionByName(
        deploy_model("trips_enriched", True)
    )


def build_gated_by_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return model statuses for gated builds before and after quarantining invalid rows."""

    def run_gated_build(raw_folder: str) -> BuildReport:
        warehouse_folder = new_scratch_path(spark, "warehouse")
        try:
            return jobs.build_warehouse(spark, raw_folder, warehouse_folder, gated=True)
        except BuildFailed as exc:
            return exc.report

    def build_after_quarantine() -> BuildReport:
        clean_folder = new_scratch_path(spark, "quarantine")
        for name in RAW_CONTRACTS:
            quarantine_invalid_rows(
                read_export(spark, data_dir, name), name, clean_folder
            )
        return run_gated_build(clean_folder)

    reports = run_concurrently(
        spark, lambda: run_gated_build(data_dir), build_after_quarantine
    )
    statuses = [
        (run_name, model, report.status(model), report.failed_checks(model))
        for run_name, report in zip(
            ("as_delivered", "quarantined"), reports, strict=True
        )
        for model in MODELS
    ]
    return create_literal_df(spark, statuses, _MODEL_STATUS_SCHEMA)


def scheduled_runs_gated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return model statuses for gated daily and monthly runs before and after cleaning new data."""
    clean_folder = new_scratch_path(spark, "clean")
    for name in RAW_CONTRACTS:
        valid_df = filter_valid_rows(read_export(spark, data_dir, name), name)
        valid_df.write.parquet(get_export_path(clean_folder, name), compression="zstd")
    warehouse = _build_initial_warehouse(spark, clean_folder)

    raw_table = warehouse.raw_table("raw_stations")
    feeds_df = read_feeds_after(spark, data_dir, raw_table.high_water_mark())
    load_report = loads.load_station_feeds(
        feeds_df, raw_table, warehouse.rejected_feeds()
    )
    statuses = _run_before_and_after_cleanup(
        warehouse, "raw_stations", load_report, jobs.update_station_models, 1
    )

    raw_table = warehouse.raw_table("raw_trips")
    if month := jobs.next_batch_month(raw_table):
        load_report = loads.load_trip_archives(
            read_archives_for_month(spark, data_dir, month), raw_table
        )
        statuses += _run_before_and_after_cleanup(
            warehouse, "raw_trips", load_report, jobs.update_trip_models, 3
        )
    return create_literal_df(spark, statuses, _RUN_STATUS_SCHEMA)


def station_day_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station versions a rerun corrects if the last day was loaded from one document."""
    warehouse = _build_initial_warehouse(spark, data_dir)
    raw_stations = warehouse.raw_table("raw_stations")
    feeds_df = read_feeds_after(spark, data_dir, raw_stations.high_water_mark())
    valid_df = parse_station_feeds(feeds_df).where(F.isnull("problem"))
    sorted_df = valid_df.orderBy(F.desc("_snapshot_date"), "fetched_at", "fetch_id")
    before_df = after_df = warehouse["dim_stations_history"]
    if first_fetch := sorted_df.select("_snapshot_date", "fetch_id").first():
        (latest_date, fetch_id), landing = first_fetch, new_scratch_path(
            spark, "landing"
        )
        partial_df = feeds_df.where(
            (snapshot_date() < latest_date) | (F.col("fetch_id") == fetch_id)
        )
        partial_df.write.parquet(get_export_path(landing, "station_feeds"))
        load_report = jobs.run_daily_stations(spark, landing, warehouse.folder)
        before_df = warehouse["dim_stations_history"]
        jobs.run_daily_stations(
            spark,
            data_dir,
            warehouse.folder,
            refetch=load_report.loaded[latest_date] > 0,
        )
        after_df = warehouse["dim_stations_history"]
    diffs = {
        "before": before_df.exceptAll(after_df),
        "after": after_df.exceptAll(before_df),
    }
    labelled_dfs = (
        df.select(F.lit(side).alias("side"), "*") for side, df in diffs.items()
    )
    return with_text_bounds(union_all(labelled_dfs))


def trial_build_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how rows and check results would change if station ids were no longer repaired."""
    folders = (
        _build_initial_warehouse(spark, data_dir).folder,
        new_scratch_path(spark, "trials"),
    )
    return evaluate_model_changes(
        spark, {"trips_deduplicated": latest_copies}, *folders
    )


def reload_months_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip fact table after reloading the months present in the landed CSV files."""
    warehouse = create_scratch_warehouse(spark)
    exported_df = read_export(spark, data_dir, "raw_trips")
    warehouse.raw_table("raw_trips").overwrite(exported_df, rebalance=False)
    jobs.update_trip_tables(warehouse)
    jobs.reload_months(spark, data_dir, warehouse.folder)
    return warehouse["fct_trips"]


def trips_deduplicated_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated trips after one incremental run per batch."""
    table = create_scratch_warehouse(spark).table("trips_deduplicated")
    staged_df = LiveModels(spark, data_dir)["stg_trips"]
    for cumulative_df in _iter_cumulative_batches(
        staged_df, collect_distinct_days(staged_df, "_batch_month")
    ):
        update_deduplicated_trips(table, cumulative_df)
    return table.read()


def fct_trips_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `fct_trips` after an initial run and one run for each of the two latest batches."""
    warehouse = create_scratch_warehouse(spark)
    staged_df = LiveModels(spark, data_dir)["stg_trips"]
    for cumulative_df in _iter_cumulative_batches(
        staged_df, collect_distinct_days(staged_df, "_batch_month")[-3:]
    ):
        update_deduplicated_trips(warehouse.table("trips_deduplicated"), cumulative_df)
        warehouse.refresh("fct_trips")
    return warehouse["fct_trips"]


def station_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the current stations into the exported station history and return the result."""
    models = LiveModels(spark, data_dir)
    merged_df = merge_current_stations(
        models["stored_station_versions"], models["stations_current"]
    )
    table = create_scratch_warehouse(spark).table("snp_stations")
    table.overwrite(merged_df)
    return with_text_bounds(table.read())


def _build_initial_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = create_scratch_warehouse(spark)
    jobs.build_warehouse(spark, data_dir, warehouse.folder)
    return warehouse


def _run_before_and_after_cleanup(
    warehouse: Warehouse,
    raw_name: str,
    load_report: loads.LoadReport,
    update_models: Callable[..., BuildReport],
    number: int,
) -> list[tuple]:
    """Return `_RUN_STATUS_SCHEMA` rows for gated runs before and after dropping invalid rows."""

    def run_gated_update(run_number: int) -> list[tuple]:
        try:
            report = update_models(warehouse, gated=True)
        except BuildFailed as exc:
            report = exc.report
        table_names = [name for name in report.outcomes if MODELS[name].contract]
        counts = run_concurrently(
            warehouse.spark, *(warehouse[name].count for name in table_names)
        )
        row_counts = dict(zip(table_names, counts, strict=True))
        return [
            (
                run_number,
                name,
                report.status(name),
                report.failed_checks(name),
                row_counts.get(name),
            )
            for name in report.outcomes
        ]

    if not (
        partitions := [
            partition for partition, count in load_report.loaded.items() if count
        ]
    ):
        return []
    initial_statuses = run_gated_update(number)
    raw_table = warehouse.raw_table(raw_name)
    raw_table.replace_partitions(
        filter_valid_rows(raw_table.read_partitions(partitions), raw_name),
        clear=partitions,
    )
    return initial_statuses + run_gated_update(number + 1)


def _iter_cumulative_batches(
    staged_df: DataFrame, months: Iterable[date]
) -> Iterator[DataFrame]:
    """Yield the staged trips up to and including each of the given batch months."""
    return (staged_df.where(F.col("_batch_month") <= month) for month in months)
