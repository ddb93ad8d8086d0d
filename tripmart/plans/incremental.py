"""Incremental updates for the three tables that are not fully rebuilt on each run.

Trip tables are partitioned by batch month (from the source file) rather than trip month. A load
therefore replaces whole partitions, and the only stored partition a run must reprocess is the
latest one, whose rides may be duplicated in the next file.

The result differs from a full refresh when duplicates are in non-adjacent months, when an old month
is reloaded, or when a station's full id first appears after its short form was stored.
`quality.audits` detects these cases.
"""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.models.stations import snp_stations
from tripmart.models.trips import deduplicate, fct_trips, known_station_ids
from tripmart.operators.combine import union_all
from tripmart.operators.history import get_last_change_day, roll_back_history
from tripmart.operators.periods import collect_distinct_days, filter_since
from tripmart.schemas import STRING, columns
from tripmart.session import run_concurrently
from tripmart.storage.contract import Contract
from tripmart.storage.journal import Record
from tripmart.storage.table import Table

logger = logging.getLogger(__name__)

_KNOWN_IDS_CONTRACT = Contract(columns(short_id=STRING, padded_id=STRING))


def overwrite_partitions_since(
    table: Table, df: DataFrame, watermark: date | None, metadata: Record | None = None
) -> int:
    """Overwrite all partitions from `watermark` onward, including those with no rows in `df`.

    If `watermark` is None, overwrite the whole table.
    """
    if watermark is None:
        return table.overwrite(df, metadata)
    return table.replace_partitions(df, table.partitions(since=watermark), metadata)


def update_deduplicated_trips(
    table: Table, staged: DataFrame, full_refresh: bool = False
) -> None:
    """Deduplicate the latest stored batch together with all newer batches.

    The number of records dropped for a missing ride id is logged and saved in `table.notes`.
    """
    watermark = None if full_refresh else table.high_water_mark()
    batch_df = filter_since(staged, "_batch_month", watermark)
    stored_ids = _StoredStationIds(table, watermark)
    (deduped_df, missing_id_count), _ = run_concurrently(
        table.spark,
        lambda: deduplicate(
            batch_df, stored_ids.read() if watermark else None, read_once=True
        ),
        stored_ids.remember_settled,
    )
    row_count = overwrite_partitions_since(
        table, deduped_df, watermark, {"rows_without_ride_id": missing_id_count}
    )
    logger.info(
        "Wrote %d rides; %d records had no ride id", row_count, missing_id_count
    )


class _StoredStationIds:
    """Cache of the known station ids in stored trips, which avoids a full scan on every run.

    Batches before the high-water mark are finalized, so their ids are cached in a small lookup table
    next to the trip data. The cache records its source partition folders and is rebuilt if any of
    them has been replaced.
    """

    def __init__(self, trips: Table, watermark: date | None):
        self._trips, self._mark = trips, watermark
        self._list = Table(
            trips.spark, f"{trips.path}/known_station_ids", _KNOWN_IDS_CONTRACT
        )
        folders = trips.partition_folders().items()
        self._settled = {
            folder: month
            for month, folder in folders
            if watermark and month < watermark
        }
        cached_folders = set(self._list.notes.get("folders", ()))
        is_cache_valid = bool(cached_folders) and cached_folders <= self._settled.keys()
        self._listed_ids = [self._list.read()] if is_cache_valid else []
        self._unlisted = [
            month
            for folder, month in self._settled.items()
            if not (is_cache_valid and folder in cached_folders)
        ]

    def read(self) -> DataFrame:
        return self._with_ids_of(
            self._unlisted + self._trips.partitions(since=self._mark)
        )

    def remember_settled(self) -> None:
        if self._unlisted:
            ids_df = self._with_ids_of(self._unlisted).distinct()
            self._list.overwrite(ids_df, {"folders": list(self._settled)})

    def _with_ids_of(self, months: list[date]) -> DataFrame:
        uncached_ids_df = known_station_ids(self._trips.read_partitions(months))
        return union_all([*self._listed_ids, uncached_ids_df])


def update_trip_fact(
    table: Table, enriched: DataFrame, full_refresh: bool = False
) -> None:
    """Overwrite the trip fact table from its latest stored batch onward.

    Using its own high-water mark lets it catch up if a job stopped between the two trip tables.
    """
    watermark = None if full_refresh else table.high_water_mark()
    overwrite_partitions_since(
        table, fct_trips(filter_since(enriched, "_batch_month", watermark)), watermark
    )


def update_station_history(
    table: Table, staged: DataFrame, redo_from: date | None = None
) -> None:
    """Apply unprocessed daily snapshots to the stored station history.

    With `redo_from`, changes from that date onward are rolled back first, so that a refetched
    snapshot replaces its earlier changes. An imported history resumes after its last change date.
    """
    history_df = table.read()
    applied_through = table.notes.get("applied_through")
    watermark = (
        date.fromisoformat(applied_through)
        if applied_through
        else get_last_change_day(history_df)
    )
    needs_rollback = bool(watermark and redo_from and redo_from <= watermark)
    if needs_rollback:
        watermark = redo_from - timedelta(days=1)
        history_df = roll_back_history(history_df, redo_from)

    pending_df = (
        staged.where(F.col("_snapshot_date") > watermark) if watermark else staged
    )
    snapshot_dates = collect_distinct_days(pending_df, "_snapshot_date")
    if snapshot_dates or needs_rollback or not table.version:
        watermark = max(snapshot_dates, default=watermark)
        metadata = {"applied_through": watermark and watermark.isoformat()}
        table.overwrite(snp_stations(pending_df, history_df, snapshot_dates), metadata)
