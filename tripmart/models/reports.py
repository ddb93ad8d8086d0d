"""The daily station fact table and the demand and rebalancing reports.

All measures are additive (counts and sums), so dashboards can roll them up to any grain and still
compute correct averages and ratios.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.functions.geo import format_location
from tripmart.models.trips import (
    CASUAL,
    ELECTRIC,
    MEMBER,
    duration_seconds,
    explode_station_events,
)

DEMAND_GRAIN = ("date_day", "hour_of_day", "rider_type", "rideable_type")


def fct_station_daily(enriched: DataFrame) -> DataFrame:
    """Count departures and arrivals per station and local date, omitting days with no activity.

    A trip that spans midnight counts as a departure on one day and an arrival on the next. A
    negative `net_flow` means that the station lost bikes.
    """
    events = explode_station_events(
        enriched,
        "rider_type",
        "rideable_type",
        date_day=("started_date_local", "ended_date_local"),
    )
    direction_filters = {
        "departures": ~F.col("is_arrival"),
        "arrivals": F.col("is_arrival"),
    }
    segment_filters = {
        "": F.lit(True),
        "member_": F.col("rider_type") == MEMBER,
        "casual_": F.col("rider_type") == CASUAL,
        "electric_": F.col("rideable_type") == ELECTRIC,
    }
    count_exprs = [
        F.count_if(direction_filter & segment_filter).alias(f"{prefix}{direction}_cnt")
        for direction, direction_filter in direction_filters.items()
        for prefix, segment_filter in segment_filters.items()
    ]
    dated_events = events.where(F.col("date_day").isNotNull())
    daily = dated_events.groupBy("station_id", "date_day").agg(*count_exprs)
    return daily.withColumn("net_flow", F.col("arrivals_cnt") - F.col("departures_cnt"))


def aggregate_hourly_demand(trips: DataFrame) -> DataFrame:
    """Aggregate trips by local date, hour, rider type and bike type.

    Trips over 24 hours indicate lost or unreturned bikes and are excluded from the duration sum.
    """
    is_within_24h = ~F.col("is_over_24h")
    total_seconds = F.sum(F.when(is_within_24h, duration_seconds()).otherwise(0))
    renamed = trips.withColumnsRenamed(
        {"started_date_local": "date_day", "started_hour_local": "hour_of_day"}
    )
    return renamed.groupBy(*DEMAND_GRAIN).agg(
        F.count("*").alias("trips_cnt"),
        F.count_if(is_within_24h).alias("trips_under_24h_cnt"),
        (total_seconds / 60).alias("duration_minutes_under_24h_sum"),
        F.count_if("is_round_trip").alias("round_trips_cnt"),
    )


def rpt_trips_hourly(trips: DataFrame, calendar: DataFrame) -> DataFrame:
    """Build the demand report by inner-joining hourly demand to the date dimension."""
    return (
        aggregate_hourly_demand(trips)
        .join(calendar, "date_day")
        .select(schemas.RPT_TRIPS_HOURLY.names)
    )


def rpt_station_daily(
    daily: DataFrame, stations: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Build the rebalancing report: daily flows with current station name, capacity and location."""
    stations_with_location = stations.withColumn(
        "station_location", format_location("station_lat", "station_lng")
    )
    report = daily.join(calendar, "date_day").join(stations_with_location, "station_id")
    return report.select(schemas.RPT_STATION_DAILY.names)
