"""The date dimension."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions import clock
from tripmart.operators.periods import date_spine

CALENDAR_START = date(2025, 1, 1)


def dim_date(
    spark: SparkSession, as_of_date: date | None, start: date = CALENDAR_START
) -> DataFrame:
    """Return one row per day from `start` until a year after `as_of_date`, or no rows if it is None."""
    return add_calendar_attributes(
        date_spine(spark, start, _add_one_year(as_of_date) if as_of_date else start)
    )


def dim_date_at_last_load(raw_trips: DataFrame) -> DataFrame:
    """Build the date dimension as of the latest trip load date, so rebuilds are reproducible."""
    last_load_date = raw_trips.agg(clock.local_date(F.max("_loaded_at"))).first()[0]
    return dim_date(raw_trips.sparkSession, last_load_date)


def add_calendar_attributes(days: DataFrame) -> DataFrame:
    """Derive calendar attributes from `date_day`. Sunday is weekday 1, but weeks start on Monday."""
    day = F.col("date_day")
    return days.select(
        day,
        F.year(day).cast("long").alias("year"),
        F.quarter(day).cast("long").alias("quarter"),
        F.month(day).cast("long").alias("month"),
        F.date_format(day, "MMMM").alias("month_name"),
        F.weekofyear(day).cast("long").alias("iso_week"),
        F.dayofweek(day).cast("long").alias("day_of_week"),
        F.date_format(day, "EEEE").alias("day_name"),
        clock.is_weekend(day).alias("is_weekend"),
        F.trunc(day, "month").alias("month_start_date"),
        F.trunc(day, "week").alias("week_start_date"),
    )


def _add_one_year(day: date) -> date:
    is_leap_day = (day.month, day.day) == (2, 29)
    return date(day.year + 1, day.month, 28 if is_leap_day else day.day)
