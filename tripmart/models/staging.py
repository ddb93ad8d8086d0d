"""Staging models that rename raw columns and convert timestamps to UTC. No rows are dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.functions import clock


def stg_trips(raw_trips: DataFrame, zone: str = clock.NETWORK_ZONE) -> DataFrame:
    """Return one row per source trip record, with both local and UTC timestamps."""
    renamed = raw_trips.withColumnRenamed("member_casual", "rider_type")
    utc_trips = local_to_utc(renamed, ["started_at", "ended_at"], zone)
    return repair_dst(utc_trips).select(schemas.STAGED_TRIPS.names)


def local_to_utc(
    df: DataFrame, timestamp_cols: list[str], zone: str = clock.NETWORK_ZONE
) -> DataFrame:
    """Convert local timestamp columns to UTC, keeping each original as `<name>_local`."""
    local_df = df.withColumnsRenamed({name: f"{name}_local" for name in timestamp_cols})
    return local_df.withColumns(
        {
            name: clock.to_instant(F.col(f"{name}_local"), zone)
            for name in timestamp_cols
        }
    )


def repair_dst(trips: DataFrame) -> DataFrame:
    """Add one hour to `ended_at` if it precedes `started_at` by less than an hour.

    When daylight saving time ends, one local hour repeats and source timestamps in it are
    ambiguous. A trip from the first 01:40 to the second 01:05 then has a negative duration. DST
    cannot explain larger gaps, so those stay negative for the data quality checks to flag.
    """
    start = F.col("started_at")
    end = F.col("ended_at")
    needs_adjustment = (end < start) & (
        clock.seconds_between(end, start) < clock.SECONDS_PER_HOUR
    )
    adjusted_end = clock.plus_seconds(end, clock.SECONDS_PER_HOUR)
    return trips.withColumn("is_dst_adjusted", needs_adjustment).withColumn(
        "ended_at", F.when(F.col("is_dst_adjusted"), adjusted_end).otherwise(end)
    )


def stg_stations(raw_stations: DataFrame) -> DataFrame:
    """Return one row per listing, keyed by the station ID used in trips (the feed's `short_name`)."""
    return raw_stations.select(
        F.col("short_name").alias("station_id"),
        F.col("station_id").alias("gbfs_station_id"),
        F.col("name").alias("station_name"),
        "region_id",
        "capacity",
        "is_charging",
        F.col("lat").alias("station_lat"),
        F.col("lon").alias("station_lng"),
        "_feed_last_updated",
        "_snapshot_date",
        "_loaded_at",
    )
