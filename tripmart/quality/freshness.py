"""Source freshness and load coverage checks."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.clock import month_number, seconds_between

# (warn, error) thresholds for the age of each source's latest load.
FRESHNESS_THRESHOLDS = {
    "raw_trips": (timedelta(days=45), timedelta(days=75)),
    "raw_stations": (timedelta(days=2), timedelta(days=4)),
}


def check_source_freshness(
    raw_df: DataFrame,
    source_name: str,
    warn_after: timedelta,
    error_after: timedelta,
    times: Sequence[datetime],
) -> DataFrame:
    """Return the latest load's age and status at each of `times`. An empty table gets `error`."""
    latest_load = raw_df.agg(F.max("_loaded_at").alias("last_loaded_at"))
    with_check_times = latest_load.select(
        F.lit(source_name).alias("source_name"),
        F.explode(F.lit(list(times))).alias("checked_at"),
        "last_loaded_at",
    )
    age = seconds_between(F.col("last_loaded_at"), F.col("checked_at"))
    status = (
        F.when(age <= warn_after.total_seconds(), "pass")
        .when(age <= error_after.total_seconds(), "warn")
        .otherwise("error")
    )
    return with_check_times.withColumns({"age_seconds": age, "status": status})


def load_coverage(
    raw_df: DataFrame, source_name: str, column: str, monthly: bool
) -> DataFrame:
    """Label each day or month, starting from the first loaded, as `loaded`, `missing` or `next`."""
    period = F.trunc(column, "month") if monthly else F.col(column)
    to_index, add_periods = (
        (month_number, F.add_months) if monthly else (F.unix_date, F.date_add)
    )
    period_counts = raw_df.groupBy(period.alias("period")).agg(
        F.count("*").alias("rows_cnt"),
        F.any_value(F.lit(source_name)).alias("source_name"),
    )
    # The window partition has only one row per period, regardless of table size.
    period_index = to_index(F.col("period"))
    gap = (
        F.lead(period_index).over(Window.partitionBy("source_name").orderBy("period"))
        - period_index
        - 1
    )
    offsets = F.sequence(F.lit(0), F.coalesce("gap", F.lit(1)))
    periods = period_counts.withColumn("gap", gap).withColumn(
        "step", F.explode(offsets)
    )
    is_loaded = F.col("step") == 0
    status = (
        F.when(is_loaded, "loaded")
        .when(F.col("gap").isNull(), "next")
        .otherwise("missing")
    )
    return periods.select(
        "source_name",
        add_periods("period", "step").alias("period_start"),
        F.when(is_loaded, F.col("rows_cnt")).otherwise(0).alias("rows_cnt"),
        status.alias("status"),
    )
