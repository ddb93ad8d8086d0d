"""Operators on the date columns that drive incremental loads."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def high_water_mark(df: DataFrame, column: str) -> date | None:
    """Return the latest date in the column, or None if the DataFrame is empty."""
    return df.agg(F.max(column)).first()[0]


def collect_distinct_days(df: DataFrame, column: str) -> list[date]:
    """Collect the sorted distinct dates. The date range bounds the result, not the table size."""
    return sorted(df.select(column).distinct().agg(F.collect_set(column)).first()[0])


def filter_since(df: DataFrame, column: str, since: date | None) -> DataFrame:
    """Return rows on or after `since`, or all if it is None. The literal enables file skipping."""
    return df if since is None else df.where(F.col(column) >= since)


def get_latest_snapshot(df: DataFrame, column: str) -> DataFrame:
    """Return the rows with the table's latest date, rather than the latest row per key."""
    return df.where(F.col(column) == F.lit(high_water_mark(df, column)))


def date_spine(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Generate one `date_day` row per day from `start` (inclusive) to `end` (exclusive)."""
    offsets_df = spark.range(0, max((end - start).days, 0), numPartitions=1)
    return offsets_df.select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day")
    )


def next_month_start(day: date) -> date:
    """Return the first day of the next calendar month."""
    return (day.replace(day=1) + timedelta(days=31)).replace(day=1)
