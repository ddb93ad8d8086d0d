"""Data quality checks and audits on the raw tables in a data directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.models.stations import backdate_station_versions
from tripmart.models.trips import trips_deduplicated
from tripmart.operators.combine import union_all
from tripmart.operators.history import with_text_bounds
from tripmart.plans.live import LiveModels
from tripmart.plans.queries import trips_deduplicated_incremental
from tripmart.quality import audits, checks, deliveries, freshness, suite
from tripmart.quality.quarantine import quarantine_invalid_rows
from tripmart.sources.exports import read_export
from tripmart.sources.landing import read_landed
from tripmart.sources.queries import load_trip_csv_files
from tripmart.storage.scratch import new_scratch_path

FRESHNESS_CHECK_TIMES = (
    datetime(2026, 5, 11, tzinfo=UTC),
    datetime(2026, 5, 13, tzinfo=UTC),
    datetime(2026, 7, 1, tzinfo=UTC),
    datetime(2026, 8, 1, tzinfo=UTC),
)


def checks_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count of each check on the staging models."""
    return suite.run_checks(suite.STAGING_CHECKS, LiveModels(spark, data_dir))


def checks_intermediate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count of each check on the intermediate trip and station models."""
    return suite.run_checks(suite.INTERMEDIATE_CHECKS, LiveModels(spark, data_dir))


def checks_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count of each check on the facts, dimensions and reports."""
    models = LiveModels(spark, data_dir)
    models.pin("fct_trips", "fct_station_daily", "stations_from_trips", "snp_stations")
    models.pin("dim_stations", "dim_stations_history", "rpt_trips_hourly")
    return suite.run_checks(suite.MART_CHECKS, models)


def trips_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw trip records that violate a staging rule, with the reasons."""
    raw_trips = read_export(spark, data_dir, "raw_trips")
    return quarantine_invalid_rows(
        raw_trips, "raw_trips", new_scratch_path(spark, "quarantine")
    )


def stations_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw station records that violate a staging rule, with the reasons."""
    raw_stations = read_export(spark, data_dir, "raw_stations")
    return quarantine_invalid_rows(
        raw_stations, "raw_stations", new_scratch_path(spark, "quarantine")
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `fct_trips` stations missing from the current feed and dates not in `dim_date`."""
    models = LiveModels(spark, data_dir)
    foreign_keys = {
        "start_station_id": ("stations_current", "station_id"),
        "end_station_id": ("stations_current", "station_id"),
        "started_date_local": ("dim_date", "date_day"),
    }
    return union_all(
        checks.relationships(
            models["fct_trips"], models[parent], column, parent_column
        ).select(
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("orphan_value"),
            "rows_cnt",
        )
        for column, (parent, parent_column) in foreign_keys.items()
    )


def check_version_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overlapping, empty and inverted ranges in the exported station history."""
    versions = read_export(spark, data_dir, "stored_station_versions")
    violations = checks.mutually_exclusive_ranges(
        versions, "station_id", "valid_from", "valid_to"
    )
    return with_text_bounds(violations, "next_valid_from")


def check_null_proportion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return excessive station and distance null rates in `fct_trips`, per batch and overall."""
    trips = LiveModels(spark, data_dir)["fct_trips"]
    return checks.null_proportion(
        trips, suite.NULL_RATE_THRESHOLDS, "_batch_month", overall=True
    )


def check_report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each report's total against its fact table."""
    models = LiveModels(spark, data_dir)
    models.pin("fct_station_daily")
    report_sources = {
        "rpt_trips_hourly": ("fct_trips", "trips_cnt"),
        "rpt_station_daily": ("fct_station_daily", None),
    }
    return union_all(
        checks.compare_totals(models[report], models[fact], measure).select(
            F.lit(report).alias("report_name"), "*"
        )
        for report, (fact, measure) in report_sources.items()
    )


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    times: tuple[datetime, ...] = FRESHNESS_CHECK_TIMES,
) -> DataFrame:
    """Check the freshness of both raw tables at each of the given times."""
    return union_all(
        freshness.check_source_freshness(
            read_export(spark, data_dir, name), name, warn_after, error_after, times
        )
        for name, (warn_after, error_after) in freshness.FRESHNESS_THRESHOLDS.items()
    )


def load_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each trip month and station snapshot date as `loaded`, `missing` or `next`."""
    periods = {
        "raw_trips": ("_batch_month", True),
        "raw_stations": ("_snapshot_date", False),
    }
    return union_all(
        freshness.load_coverage(
            read_export(spark, data_dir, name), name, column, monthly
        )
        for name, (column, monthly) in periods.items()
    )


def duplicate_rides_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rides that are duplicated in the raw trips."""
    return audits.find_duplicate_rides(read_export(spark, data_dir, "raw_trips"))


def short_station_ids_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each short station id lost a trailing zero or is valid as is."""
    models = LiveModels(spark, data_dir)
    return audits.audit_short_station_ids(models["raw_trips"], models["raw_stations"])


def clock_repairs_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of trips with repaired or suspect timestamps."""
    return audits.count_clock_repairs_by_day(
        LiveModels(spark, data_dir)["trips_enriched"]
    )


def batch_cut_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each monthly batch was split by trip start or end date."""
    return audits.audit_batch_boundaries(read_export(spark, data_dir, "raw_trips"))


def incremental_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows where incremental monthly loads differ from a full refresh."""
    full_refresh = trips_deduplicated(
        LiveModels(spark, data_dir)["stg_trips"], read_once=True
    )
    return audits.find_incremental_drift(
        trips_deduplicated_incremental(spark, data_dir), full_refresh
    )


def reissued_months_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rides that the landed CSV files would add, remove or change."""
    loaded = read_export(spark, data_dir, "raw_trips")
    return audits.diff_reissued_trips(loaded, load_trip_csv_files(spark, data_dir))


def station_position_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distance from trip starts to each station's feed position."""
    models = LiveModels(spark, data_dir)
    history = backdate_station_versions(models["snp_stations"])
    return audits.audit_station_positions(models["trips_enriched"], history)


def trip_archive_audit(spark: SparkSession, landing: str) -> DataFrame:
    """Count the records and errors in each landed archive."""
    return deliveries.summarize_archives(read_landed(spark, landing, "trip_archives"))


def station_feed_coverage(spark: SparkSession, landing: str) -> DataFrame:
    """Return each area's daily feed status: `listed`, `empty`, `unreadable` or `not_fetched`."""
    return deliveries.compute_feed_coverage(
        read_landed(spark, landing, "station_feeds")
    )
