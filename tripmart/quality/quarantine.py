"""Quarantine raw rows that would fail the staging checks, so the build can use the valid rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.text import concat_matching_labels
from tripmart.models.trips import BIKE_TYPES, CLASSIC, RIDER_TYPES
from tripmart.models.staging import local_to_utc, repair_dst
from tripmart.operators.joins import join_lookup
from tripmart.operators.materialize import materialize_with_stats
from tripmart.quality.checks import is_below, is_missing, unique_combination
from tripmart.session import run_concurrently
from tripmart.sources.exports import get_export_path


def validate_trips(raw_trips: DataFrame) -> DataFrame:
    """Add a `reasons` column listing the rules that each row violates, empty for valid rows."""
    rules = {
        "null_ride_id": is_missing("ride_id"),
        "null_rideable_type": is_missing("rideable_type"),
        "bad_rideable_type": ~F.col("rideable_type").isin(*BIKE_TYPES),
        "null_rider_type": is_missing("member_casual"),
        "bad_rider_type": ~F.col("member_casual").isin(*RIDER_TYPES),
        "null_started_at": is_missing("started_at"),
        "null_ended_at": is_missing("ended_at"),
        "classic_without_start": is_missing(
            "start_station_id", f"rideable_type = '{CLASSIC}'"
        ),
    }
    return raw_trips.withColumn("reasons", concat_matching_labels(rules))


def validate_stations(raw_stations: DataFrame) -> DataFrame:
    """Add `reasons` as in `validate_trips`. All rows with a duplicate station and date fail."""
    join_keys = {name: name for name in ("short_name", "_snapshot_date")}
    duplicates = materialize_with_stats(
        unique_combination(raw_stations, list(join_keys))
    )
    rules = {
        "null_short_name": is_missing("short_name"),
        "null_feed_id": is_missing("station_id"),
        "null_capacity": is_missing("capacity"),
        "negative_capacity": is_below("capacity", 0),
        "listed_twice": F.col("listings") > 1,
    }
    with_counts = join_lookup(
        raw_stations, duplicates, join_keys, {"rows_cnt": "listings"}, nulls_match=True
    )
    return with_counts.select(
        *raw_stations.columns, concat_matching_labels(rules).alias("reasons")
    )


_VALIDATORS = {"raw_trips": validate_trips, "raw_stations": validate_stations}


def filter_valid_rows(raw_df: DataFrame, table_name: str) -> DataFrame:
    """Return a raw table's valid rows, excluding trips with negative duration after DST repair."""
    valid_df = (
        _VALIDATORS[table_name](raw_df).where(F.col("reasons") == "").drop("reasons")
    )
    if table_name != "raw_trips":
        return valid_df
    records = valid_df.withColumn("record", F.struct(*raw_df.columns))
    utc_trips = repair_dst(local_to_utc(records, ["started_at", "ended_at"]))
    return utc_trips.where(F.col("ended_at") >= F.col("started_at")).select("record.*")


def quarantine_invalid_rows(
    raw_df: DataFrame, table_name: str, output_dir: str
) -> DataFrame:
    """Write valid and invalid rows separately to a new export directory; return the invalid rows.

    Valid rows keep the table's name, so that a warehouse can be built from `output_dir`. Invalid
    rows are written alongside them as `<table_name>_quarantine`.
    """
    validated_df = _VALIDATORS[table_name](raw_df)
    is_valid = F.col("reasons") == ""
    quarantine_path = get_export_path(output_dir, f"{table_name}_quarantine")
    run_concurrently(
        raw_df.sparkSession,
        lambda: validated_df.where(is_valid)
        .drop("reasons")
        .write.parquet(get_export_path(output_dir, table_name)),
        lambda: validated_df.where(~is_valid).write.parquet(quarantine_path),
    )
    return raw_df.sparkSession.read.schema(validated_df.schema).parquet(quarantine_path)
