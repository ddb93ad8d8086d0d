"""Demand analysis by season, weekday, hour and rider type, based on `rpt_trips_hourly`."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.clock import date_range, hours_of_day
from tripmart.models.trips import ELECTRIC, RIDER_TYPES
from tripmart.operators.joins import with_group_share
from tripmart.operators.materialize import checkpoint

# Three months each, starting with December.
SEASONS = ["winter", "spring", "summer", "autumn"]


def demand_profile(
    hourly: DataFrame,
    dimensions: Sequence[str] = ("season", "hour_of_day", "rider_type"),
) -> DataFrame:
    """Aggregate demand over a cube of `dimensions`, which may be `season` or any report column.

    `grouping_level` is a bitmask of the rolled-up columns, with the last column as the least
    significant bit. Averages and shares are ratios of sums, never averages of averages.
    """
    season = F.lit(SEASONS)[F.floor(F.month("date_day") % 12 / 3).cast("int")]
    minutes = F.sum("duration_minutes_under_24h_sum")
    trip_count = F.sum("trips_under_24h_cnt")
    cube = hourly.withColumn("season", season).cube(*dimensions)
    aggregated = cube.agg(
        F.grouping_id().cast("long").alias("grouping_level"),
        F.sum("trips_cnt").alias("trips_cnt"),
        F.try_divide(minutes, trip_count).alias("avg_duration_minutes"),
        (F.sum("round_trips_cnt") / F.sum("trips_cnt")).alias("round_trip_share"),
    )
    # Each grouping level sums to the grand total.
    shares = with_group_share(
        aggregated, ["grouping_level"], "trips_cnt", "trips_share"
    )
    return shares.select("grouping_level", *shares.drop("grouping_level").columns)


def weekday_hour_demand(hourly: DataFrame) -> DataFrame:
    """Return average trips per weekday and hour. Days and hours without trips count as zero."""
    hourly = checkpoint(
        hourly.select(
            "date_day", "day_of_week", "hour_of_day", "rider_type", "trips_cnt"
        )
    )
    weekday = F.dayofweek("date_day").cast("long").alias("day_of_week")
    day_counts = (
        _report_date_range(hourly).groupBy(weekday).agg(F.count("*").alias("days_cnt"))
    )
    spine = day_counts.withColumn("hour_of_day", F.explode(hours_of_day()))
    trip_counts = hourly.groupBy("day_of_week", "hour_of_day").agg(
        F.sum("trips_cnt").alias("trips_cnt"),
        *(
            _sum_trips_where(F.col("rider_type") == rider).alias(rider)
            for rider in RIDER_TYPES
        ),
    )
    zero_filled = spine.join(
        trip_counts, ["day_of_week", "hour_of_day"], "left"
    ).fillna(0)
    return zero_filled.select(
        "day_of_week",
        "hour_of_day",
        "days_cnt",
        "trips_cnt",
        (F.col("trips_cnt") / F.col("days_cnt")).alias("avg_trips"),
        *(
            (F.col(rider) / F.col("days_cnt")).alias(f"avg_{rider}_trips")
            for rider in RIDER_TYPES
        ),
    )


def monthly_trend(hourly: DataFrame, last_batch: date | None) -> DataFrame:
    """Return monthly trip counts, e-bike share and month-over-month growth per rider type.

    Trips that cross a month boundary arrive in the next month's file, so `is_final` is true only
    for months before `last_batch`, the latest loaded batch.
    """
    month = F.col("month_start_date")
    trips = F.col("trips_cnt")
    ebike_trips = _sum_trips_where(F.col("rideable_type") == ELECTRIC)
    monthly = hourly.groupBy(month, "rider_type").agg(
        F.sum(trips).alias("trips_cnt"),
        (ebike_trips / F.sum(trips)).alias("electric_share"),
    )
    window = Window.partitionBy("rider_type").orderBy(month)
    is_consecutive = F.add_months(F.lag(month).over(window), 1) == month
    prev_trips = F.when(is_consecutive, F.lag(trips).over(window))
    is_final = F.coalesce(F.lit(last_batch) >= F.add_months(month, 1), F.lit(False))
    return monthly.withColumns(
        {"growth": (trips - prev_trips) / prev_trips, "is_final": is_final}
    )


def unusual_days(hourly: DataFrame) -> DataFrame:
    """Compare daily trip counts with the median for the same weekday over the previous four weeks.

    Counts below half the median are flagged `low` (e.g. a storm, an outage or missing source data)
    and those above twice the median `high`. The first four weeks have no baseline and are excluded.
    """
    trips = F.col("trips_cnt")
    expected = F.col("expected_trips")
    totals = checkpoint(hourly.groupBy("date_day").agg(F.sum(trips).alias("trips_cnt")))
    zero_filled = _report_date_range(totals).join(totals, "date_day", "left").fillna(0)
    weekday_window = Window.partitionBy(F.dayofweek("date_day")).orderBy("date_day")
    prev_counts = F.sort_array(
        F.collect_list(trips).over(weekday_window.rowsBetween(-4, -1))
    )
    median = (F.get("earlier", 1) + F.get("earlier", 2)) / 2
    status = F.when(trips < expected / 2, "low").when(trips > expected * 2, "high")
    return (
        zero_filled.withColumn("earlier", prev_counts)
        .where(F.size("earlier") == 4)
        .select("date_day", trips, median.alias("expected_trips"))
        .withColumn("status", status.otherwise("usual"))
    )


def _report_date_range(report: DataFrame) -> DataFrame:
    """Build a date spine from the report's earliest to its latest `date_day`."""
    days = report.agg(date_range(F.min("date_day"), F.max("date_day")).alias("days"))
    return days.select(F.explode("days").alias("date_day"))


def _sum_trips_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("trips_cnt")).otherwise(0))
