"""SCD Type 2 history: one row per version of a key, valid over [`valid_from`, `valid_to`)."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.clock import utc_date, utc_midnight, format_utc
from tripmart.operators.joins import join_lookup
from tripmart.operators.literals import create_literal_df
from tripmart.operators.materialize import materialize_with_stats
from tripmart.schemas import DATE, columns

# Sentinel bounds for versions with an unknown start or an open end.
MIN_VALID_FROM = date(1900, 1, 1)
MAX_VALID_TO = date(9999, 12, 31)


def min_valid_from() -> Column:
    """Return the sentinel `valid_from` for a version with no known start."""
    return utc_midnight(F.lit(MIN_VALID_FROM))


def max_valid_to() -> Column:
    """Return the sentinel `valid_to` for an open version."""
    return utc_midnight(F.lit(MAX_VALID_TO))


def is_open() -> Column:
    """Return a predicate that matches open (current) versions."""
    return F.col("valid_to") == max_valid_to()


def extend_history(
    history: DataFrame | None,
    snapshots: DataFrame,
    date_col: str,
    snapshot_dates: Sequence[date],
    key: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Apply any number of full daily snapshots to a history in a single shuffle.

    `snapshots` has one row per key and date. `snapshot_dates` must be sorted; each date takes
    effect at midnight UTC and must be later than every change in `history`. A version opens when
    a key appears or a value in `tracked_cols` changes. A missing key closes its open version.

    Each snapshot row is valid until the next snapshot, and each existing open version until the
    first. Adjacent intervals with equal tracked values are then merged into versions.
    """
    periods = create_literal_df(
        snapshots.sparkSession,
        zip(snapshot_dates, [*snapshot_dates[1:], MAX_VALID_TO], strict=False),
        columns(**{date_col: DATE, "_next_day": DATE}),
    )
    intervals = snapshots.join(periods, date_col).select(
        *snapshots.columns,
        utc_midnight(F.col(date_col)).alias("valid_from"),
        utc_midnight(F.col("_next_day")).alias("valid_to"),
    )
    if history is None:
        return _merge_adjacent_versions(intervals, key, tracked_cols)
    if not snapshot_dates:
        return history
    open_versions = history.where(is_open()).withColumn(
        "valid_to", utc_midnight(F.lit(snapshot_dates[0]))
    )
    return history.where(~is_open()).unionByName(
        _merge_adjacent_versions(
            open_versions.unionByName(intervals), key, tracked_cols
        )
    )


def _merge_adjacent_versions(
    intervals: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Merge each run of contiguous intervals with equal tracked values into its first row."""
    ordered_window = Window.partitionBy(key).orderBy("valid_from")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tracked_values = F.struct(*tracked_cols)
    previous_end = F.lag("valid_to").over(ordered_window)
    is_contiguous = previous_end.eqNullSafe(F.col("valid_from"))
    # Rows for the same key are nearly identical, so sorting first improves shuffle compression.
    flagged = intervals.sortWithinPartitions(key, "valid_from").withColumns(
        {
            "_continues": is_contiguous
            & F.lag(tracked_values).over(ordered_window).eqNullSafe(tracked_values),
            "_previous_end": previous_end,
            "_last_end": F.max("valid_to").over(unbounded_window),
        }
    )
    run_end = F.coalesce(
        F.lead("_previous_end").over(ordered_window), F.col("_last_end")
    )
    return (
        flagged.where(~F.col("_continues"))
        .withColumn("valid_to", run_end)
        .select(intervals.columns)
    )


def get_last_change_day(history: DataFrame) -> date | None:
    """Return the latest UTC date on which a version opened or closed, or None for an empty history."""
    changed_at = F.greatest("valid_from", F.when(~is_open(), F.col("valid_to")))
    return history.agg(utc_date(F.max(changed_at))).first()[0]


def roll_back_history(history: DataFrame, cutoff_date: date) -> DataFrame:
    """Return the history with all snapshots on or after `cutoff_date` rolled back."""
    cutoff = utc_midnight(F.lit(cutoff_date))
    valid_to = F.when(F.col("valid_to") >= cutoff, max_valid_to()).otherwise(
        F.col("valid_to")
    )
    return history.where(F.col("valid_from") < cutoff).withColumn("valid_to", valid_to)


def merge_snapshot(
    history: DataFrame,
    snapshot_df: DataFrame,
    date_col: str,
    key: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Merge one full snapshot, with one row per key, into a possibly inconsistent history.

    Open versions are closed if they changed or their key is missing, and a new version is inserted
    for each snapshot key left without an open one. Unlike `extend_history`, this evaluates each
    existing row independently, so duplicate, overlapping and inverted intervals are all preserved.
    An empty snapshot is a no-op.
    """
    snapshot = materialize_with_stats(snapshot_df, day=F.max(date_col))
    if snapshot.count == 0:
        return history
    as_of = utc_midnight(F.lit(snapshot.metrics["day"]))
    snapshot_aliases = {column: f"_now_{column}" for column in (key, *tracked_cols)}
    is_unchanged = F.col(snapshot_aliases[key]).isNotNull()
    for column in tracked_cols:
        is_unchanged &= F.col(column).eqNullSafe(F.col(snapshot_aliases[column]))

    joined = join_lookup(history, snapshot, {key: key}, snapshot_aliases)
    valid_to = F.when(is_open() & ~is_unchanged, as_of).otherwise(F.col("valid_to"))
    unchanged_keys = joined.where(is_open() & is_unchanged).select(key).distinct()
    new_versions = snapshot.rows.join(unchanged_keys, key, "left_anti").withColumns(
        {"valid_from": as_of, "valid_to": max_valid_to()}
    )
    return (
        joined.withColumn("valid_to", valid_to)
        .select(history.columns)
        .unionByName(new_versions)
    )


def backdate_first_versions(history: DataFrame, key: str) -> DataFrame:
    """Backdate each key's earliest version so facts that predate the history still match one."""
    is_first = F.row_number().over(Window.partitionBy(key).orderBy("valid_from")) == 1
    return history.withColumn(
        "valid_from", F.when(is_first, min_valid_from()).otherwise(F.col("valid_from"))
    )


def with_text_bounds(history: DataFrame, *extra_cols: str) -> DataFrame:
    """Format the bounds as UTC strings, as pandas and many other tools cannot represent year 9999."""
    timestamp_cols = ("valid_from", "valid_to", *extra_cols)
    return history.withColumns(
        {name: format_utc(F.col(name)) for name in timestamp_cols}
    )
