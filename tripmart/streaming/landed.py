"""Streaming ingestion of landing files into a warehouse, as an alternative to scheduled loads."""

import logging
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.functions.text import is_padded_id
from tripmart.models.trips import (
    fct_trips,
    build_padded_id_lookup,
    explode_station_ids,
    trips_deduplicated,
)
from tripmart.operators.combine import union_all
from tripmart.operators.joins import join_lookup
from tripmart.operators.materialize import materialize_with_stats
from tripmart.operators.periods import collect_distinct_days, filter_since
from tripmart.operators.ranking import keep_latest
from tripmart.plans.incremental import (
    update_station_history,
    overwrite_partitions_since,
)
from tripmart.plans.loads import (
    load_station_feeds,
    load_trip_records,
    report_misplaced_files,
)
from tripmart.plans.warehouse import Warehouse
from tripmart.schemas import DATE, STRING, columns
from tripmart.sources.station_feed import snapshot_date
from tripmart.sources.trip_csv import get_latest_trip_files, read_trip_records
from tripmart.storage.contract import Contract
from tripmart.storage.table import Table
from tripmart.streaming.job import UpsertJob

logger = logging.getLogger(__name__)

RECEIVED_FILES = Contract(
    columns(*schemas.TRIP_CSV_FILES[:-1], parsed_in=STRING, _batch_month=DATE),
    partition_by="_batch_month",
)
STATION_IDS = Contract(
    columns(station_id=STRING, _batch_month=DATE), partition_by="_batch_month"
)
RECEIVED_FEEDS = Contract(
    columns(*schemas.STATION_FEEDS, _snapshot_date=DATE), partition_by="_snapshot_date"
)


class TripFilesJob(UpsertJob):
    """Incrementally updates the raw, deduplicated and fact trip tables to match a full rebuild.

    Each month loads atomically, but its files can span micro-batches. Each file is therefore parsed
    once and stored, and affected months are rebuilt from the stored records. A month stays empty
    while any of its files is invalid. This would also clear a month loaded by another process, so
    the job rejects a warehouse that already contains trips from outside this stream.
    """

    name = "trip_files"

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(spark, base_path)
        self.warehouse = Warehouse(spark, base_path)
        self.received = Table(spark, f"{base_path}/received_trip_files", RECEIVED_FILES)
        self.parsed = f"{base_path}/parsed_trip_files"
        # Track monthly station ids before and after deduplication to avoid rescanning old trips.
        self.delivered_ids = Table(
            spark, f"{base_path}/delivered_station_ids", STATION_IDS
        )
        self.stored_ids = Table(spark, f"{base_path}/stored_station_ids", STATION_IDS)
        if (
            self.warehouse.raw_table("raw_trips").partitions()
            and not self.received.version
        ):
            raise ValueError(
                f"{base_path} holds trips that did not come through this stream"
            )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        report_misplaced_files(batch_df)
        files_df = get_latest_trip_files(batch_df)
        months = collect_distinct_days(files_df, "_batch_month")
        if not months:
            return
        if self.received.notes.get("delivery") != batch_id:
            self._receive(files_df, months, batch_id)
        raw_trips = self.warehouse.raw_table("raw_trips")
        load_trip_records(self._counting_records(months), raw_trips, clear=months)
        affected_df = self.warehouse["stg_trips"].where(
            F.col("_batch_month").isin(months)
        )
        self.delivered_ids.replace_partitions(
            _get_station_ids_by_month(affected_df), clear=months
        )
        since = self._update_deduplicated(months[0], batch_id)
        enriched_df = filter_since(
            self.warehouse["trips_enriched"], "_batch_month", since
        )
        overwrite_partitions_since(
            self.stored_ids, _get_station_ids_by_month(enriched_df), since
        )
        overwrite_partitions_since(
            self.warehouse.table("fct_trips"), fct_trips(enriched_df), since
        )

    def result(self) -> DataFrame:
        return self.warehouse["fct_trips"]

    def _receive(self, files_df: DataFrame, months: list[date], batch_id: int) -> None:
        """Parse incoming files into a new folder and record the latest file for each path."""
        folder = f"delivery-{uuid.uuid4().hex}"
        writer = read_trip_records(files_df).write.partitionBy("_batch_month")
        writer.parquet(f"{self.parsed}/parsed_in={folder}")
        incoming_df = files_df.withColumn("parsed_in", F.lit(folder)).select(
            RECEIVED_FILES.schema.names
        )
        combined_df = self.received.read_partitions(months).unionByName(incoming_df)
        latest_df = keep_latest(combined_df, ["file_path"], ["landed_at", "file_id"])
        self.received.replace_partitions(latest_df, notes={"delivery": batch_id})

    def _counting_records(self, months: list[date]) -> DataFrame:
        """Read the parsed records for the latest version of each file in the given months."""
        latest_files = materialize_with_stats(
            self.received.read_partitions(months), at=F.collect_set("parsed_in")
        )
        folders = (
            f"{self.parsed}/parsed_in={name}" for name in latest_files.metrics["at"]
        )
        parsed_df = self.spark.read.option("basePath", self.parsed).parquet(*folders)
        join_keys = {name: name for name in ("file_path", "parsed_in")}
        return join_lookup(
            parsed_df.where(F.col("_batch_month").isin(months)),
            latest_files,
            join_keys,
            {},
            "left_semi",
        )

    def _update_deduplicated(
        self, first_changed_month: date, batch_id: int
    ) -> date | None:
        """Rebuild stale partitions and return the first month rebuilt, or None for a full rebuild.

        The month is saved in the commit metadata because a replay could not detect what was stale.
        """
        table = self.warehouse.table("trips_deduplicated")
        staged_df = self.warehouse["stg_trips"]
        if table.notes.get("delivery") == batch_id:
            return table.notes["since"] and date.fromisoformat(table.notes["since"])
        high_water_mark = table.high_water_mark()
        since = id_lookup_df = None
        if high_water_mark and first_changed_month >= high_water_mark:
            id_lookup_df = build_padded_id_lookup(self.delivered_ids.read())
            stale_df = _find_months_with_stale_ids(self.stored_ids.read(), id_lookup_df)
            overlap_df = _find_months_sharing_rides(
                staged_df, table.read(), first_changed_month
            )
            since = min(
                [
                    first_changed_month,
                    *collect_distinct_days(stale_df.union(overlap_df), "_batch_month"),
                ]
            )
        deduplicated_df = trips_deduplicated(
            filter_since(staged_df, "_batch_month", since), id_lookup_df
        )
        overwrite_partitions_since(
            table,
            deduplicated_df,
            since,
            {"delivery": batch_id, "since": since and str(since)},
        )
        return since


def _get_station_ids_by_month(trips_df: DataFrame) -> DataFrame:
    return explode_station_ids(trips_df, "_batch_month").distinct()


def _find_months_sharing_rides(
    staged_df: DataFrame, stored_df: DataFrame, since: date
) -> DataFrame:
    """Find earlier months that share a ride id with staged or stored trips from `since` onward."""
    is_older = F.col("_batch_month") < since
    recent_ids_df = union_all(
        df.where(~is_older).select("ride_id") for df in (staged_df, stored_df)
    )
    ride_ids = materialize_with_stats(recent_ids_df.distinct())
    return (
        staged_df.where(is_older)
        .join(ride_ids.hinted, "ride_id", "left_semi")
        .select("_batch_month")
    )


def _find_months_with_stale_ids(
    stored_ids_df: DataFrame, id_lookup_df: DataFrame
) -> DataFrame:
    """Find months with a station id that was added to or removed from the trailing-zero lookup."""
    station_id = F.col("station_id")
    repairable_df = stored_ids_df.join(
        id_lookup_df, station_id == F.col("short_id"), "left_semi"
    )
    unmatched_df = stored_ids_df.where(is_padded_id(station_id)).join(
        id_lookup_df, station_id == F.col("padded_id"), "left_anti"
    )
    return repairable_df.union(unmatched_df).select("_batch_month")


class StationFeedsJob(UpsertJob):
    """Incrementally updates the raw station snapshots and the SCD Type 2 history.

    A daily snapshot combines the feeds of all areas, which can span micro-batches. The job
    therefore stores the documents, reloads each affected day and rebuilds the history from there.
    Days loaded by another process are skipped with a warning because the documents for their other
    areas are not stored; the daily job can reload them.
    """

    name = "station_feeds"

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(spark, base_path)
        self.warehouse = Warehouse(spark, base_path)
        self.received = Table(
            spark, f"{base_path}/received_station_feeds", RECEIVED_FEEDS
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        feeds_df = batch_df.withColumn("_snapshot_date", snapshot_date())
        days = self._own_days(collect_distinct_days(feeds_df, "_snapshot_date"))
        if not days:
            return
        feeds_df = feeds_df.where(F.col("_snapshot_date").isin(days))
        combined_df = self.received.read_partitions(days).unionByName(feeds_df)
        self.received.replace_partitions(combined_df.dropDuplicates(["fetch_id"]))
        warehouse = self.warehouse
        load_station_feeds(
            self.received.read_partitions(days),
            warehouse.raw_table("raw_stations"),
            warehouse.rejected_feeds(),
        )
        history = warehouse.table("snp_stations")
        update_station_history(history, warehouse["stg_stations"], redo_from=days[0])

    def result(self) -> DataFrame:
        return self.warehouse["snp_stations"]

    def _own_days(self, days: list[date]) -> list[date]:
        loaded_days = set(self.warehouse.raw_table("raw_stations").partitions())
        externally_loaded_days = loaded_days.difference(self.received.partitions())
        for day in sorted(externally_loaded_days.intersection(days)):
            logger.warning(
                "Refused the feeds of %s, which did not come through this stream", day
            )
        return [day for day in days if day not in externally_loaded_days]
