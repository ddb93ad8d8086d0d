"""Load landed data into the raw tables. Loads overwrite whole partitions, so reruns are safe."""

import logging
from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.functions.text import base_name, parse_month_prefix
from tripmart.operators.materialize import checkpoint
from tripmart.session import run_concurrently
from tripmart.sources import station_feed
from tripmart.sources.trip_archives import read_archived_records
from tripmart.sources.trip_csv import get_latest_trip_files, read_trip_records
from tripmart.storage.contract import Contract
from tripmart.storage.table import Table

logger = logging.getLogger(__name__)

REJECTED_FEEDS_CONTRACT = Contract(
    station_feed.FETCH_SCHEMA, partition_by="_snapshot_date"
)


@dataclass(frozen=True)
class LoadReport:
    """Loaded row counts and rejection reasons per partition (month or day)."""

    loaded: dict[date, int]
    rejected: dict[date, str]
    ignored_files: int = 0

    def log(self, table: Table) -> None:
        """Log one line per loaded or rejected partition."""
        for partition, row_count in sorted(self.loaded.items()):
            logger.info(
                "Loaded %d rows for %s into %s", row_count, partition, table.path
            )
        for partition, reason in sorted(self.rejected.items()):
            logger.warning("Rejected for %s: %s", partition, reason)


def load_trip_csv_files(
    files_df: DataFrame, raw_trips: Table, loaded_at: datetime | None = None
) -> LoadReport:
    """Load landed CSV files by month. A single parse error rejects the whole month."""
    records_df, ignored_count = run_concurrently(
        files_df.sparkSession,
        lambda: read_trip_records(get_latest_trip_files(files_df)),
        lambda: report_misplaced_files(files_df),
    )
    return replace(
        load_trip_records(records_df, raw_trips, loaded_at), ignored_files=ignored_count
    )


def load_trip_archives(
    archives_df: DataFrame, raw_trips: Table, loaded_at: datetime | None = None
) -> LoadReport:
    """Load zip archives by month. Any corrupt archive or parse error rejects the whole month."""
    return load_trip_records(read_archived_records(archives_df), raw_trips, loaded_at)


def report_misplaced_files(files_df: DataFrame) -> int:
    """Log and count the CSV files that are skipped because their path has no month prefix."""
    path = F.col("file_path")
    misplaced_df = files_df.where(
        path.endswith(".csv") & parse_month_prefix(path, "/").isNull()
    )
    count, example_path = misplaced_df.agg(F.count("*"), F.min(path)).first()
    if count:
        logger.warning(
            "Ignored %d files outside a month's folder, such as %s", count, example_path
        )
    return count


def load_trip_records(
    records_df: DataFrame,
    raw_trips: Table,
    loaded_at: datetime | None = None,
    clear: Collection[date] = (),
) -> LoadReport:
    """Write parsed records once, audit them, and publish only the months without errors.

    Rejected months keep their existing rows, as do months whose files have no records, which are
    reported with 0 rows. Months in `clear` have their existing rows deleted in both cases.
    """
    report = LoadReport({}, {})
    observation = Observation()
    is_faulty = F.col("is_faulty")
    is_trip = F.col("record_number") > 0
    observed_df = records_df.observe(
        observation, F.collect_set("_batch_month").alias("months")
    )
    # Error rows are written with the full file path and a null load time, and are never published.
    lineage_df = add_lineage(
        observed_df.where(is_trip | is_faulty), loaded_at
    ).withColumns(
        {
            "_source_file": F.when(is_faulty, F.col("file_path")).otherwise(
                F.col("_source_file")
            ),
            "_loaded_at": F.when(~is_faulty, F.col("_loaded_at")),
        }
    )

    def audit_months(written_df: DataFrame) -> Collection[date]:
        error_file = F.when(F.isnull("_loaded_at"), F.col("_source_file"))
        monthly_stats_df = written_df.groupBy("_batch_month").agg(
            F.count("*"), F.count(error_file), F.min(error_file)
        )
        for month, trip_count, error_count, example_path in monthly_stats_df.collect():
            if error_count:
                report.rejected[month] = (
                    f"{error_count} faults, the first in {example_path}"
                )
            else:
                report.loaded[month] = trip_count
        return list(report.loaded)

    raw_df = lineage_df.select(schemas.RAW_TRIPS.names)
    raw_trips.replace_partitions(raw_df, clear, rebalance=False, audit=audit_months)
    for month in set(observation.get.get("months") or ()) - report.rejected.keys():
        report.loaded.setdefault(month, 0)
    report.log(raw_trips)
    return report


def add_lineage(records_df: DataFrame, loaded_at: datetime | None) -> DataFrame:
    """Add source file and load timestamp columns to parsed trip records."""
    lineage = {
        "_source_file": base_name(F.col("file_path")),
        "_loaded_at": _load_time(loaded_at),
    }
    return records_df.withColumns(lineage)


def load_station_feeds(
    feeds_df: DataFrame,
    raw_stations: Table,
    reject_table: Table,
    loaded_at: datetime | None = None,
) -> LoadReport:
    """Overwrite each daily partition that has a valid document with the stations of all its areas.

    Documents that fail to parse are recorded in `reject_table`.
    """
    parsed_df = checkpoint(station_feed.parse_station_feeds(feeds_df))
    latest_valid_df = station_feed.get_latest_valid_documents(parsed_df)
    counts_df = latest_valid_df.select(
        "_snapshot_date", F.size("stations").alias("listed")
    )
    combined_df = counts_df.unionByName(
        parsed_df.select("_snapshot_date", "problem"), allowMissingColumns=True
    )
    daily_stats_df = combined_df.groupBy("_snapshot_date").agg(
        F.sum("listed"), F.count("problem")
    )
    report = LoadReport({}, {})
    for day, station_count, error_count in daily_stats_df.collect():
        if station_count is not None:
            report.loaded[day] = station_count
        if error_count:
            report.rejected[day] = f"{error_count} unreadable documents"

    if report.rejected:
        invalid_df = parsed_df.where(F.col("problem").isNotNull())
        reject_table.replace_partitions(
            invalid_df.select(station_feed.FETCH_SCHEMA.names)
        )
    if any(report.loaded.values()) or report.loaded.keys() & raw_stations.partitions():
        stations_df = station_feed.flatten_station_feeds(latest_valid_df)
        timestamped_df = stations_df.withColumn("_loaded_at", _load_time(loaded_at))
        raw_stations.replace_partitions(timestamped_df, clear=report.loaded)
    report.log(raw_stations)
    return report


def _load_time(loaded_at: datetime | None) -> Column:
    return F.current_timestamp() if loaded_at is None else F.lit(loaded_at)
