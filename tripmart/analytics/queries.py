"""Entry points that run each analysis with default settings on the raw tables in a data directory.

To run an analysis on a built warehouse, pass its tables directly to the underlying function.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripmart.analytics import (
    connections,
    demand,
    estimates,
    fleet,
    flows,
    network,
    rebalancing,
    routes,
)
from tripmart.models.stations import backdate_station_versions
from tripmart.operators.periods import high_water_mark
from tripmart.plans.live import LiveModels
from tripmart.storage.scratch import new_scratch_path
from tripmart.storage.table import Table


def rebalancing_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 stations with the largest net bike loss."""
    models = LiveModels(spark, data_dir)
    return flows.rebalancing_candidates(
        models["fct_station_daily"], models.stations_among
    )


def dense_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per station and day, with idle days zero-filled."""
    models = LiveModels(spark, data_dir)
    return flows.dense_station_days(
        models["fct_station_daily"], models["dim_stations"], models["dim_date"]
    )


def station_net_flow_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's rolling 7-day, rolling 28-day and cumulative net flow."""
    return flows.rolling_net_flow(LiveModels(spark, data_dir)["fct_station_daily"])


def station_drain_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's streaks of three or more consecutive days of negative net flow."""
    return flows.drain_streaks(LiveModels(spark, data_dir)["fct_station_daily"])


def station_intraday_swing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bikes and free docks each station needed at the start of each day."""
    return flows.intraday_swing(LiveModels(spark, data_dir)["trips_enriched"])


def station_dock_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the docks each station needs to avoid intraday rebalancing on 90% of active days."""
    models = LiveModels(spark, data_dir)
    swings = flows.intraday_swing(models["trips_enriched"])
    return flows.dock_sizing(swings, models["stations_current"])


def station_flow_vs_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's monthly traffic and largest daily loss, normalized by capacity."""
    models = LiveModels(spark, data_dir)
    station_history = backdate_station_versions(models["snp_stations"])
    return flows.flow_vs_capacity(models["fct_station_daily"], station_history)


def station_hourly_flow_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's departures, arrivals and net flow by hour of day."""
    return flows.hourly_flow_profile(LiveModels(spark, data_dir)["trips_enriched"])


def fct_trips_date_range_read(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2026, 2, 25),
    last_day: date = date(2026, 3, 3),
) -> DataFrame:
    """Read departures in a date range from the published trip fact table."""
    published_trips = LiveModels(spark, data_dir).published("fct_trips")
    return routes.departures_between(published_trips, first_day, last_day)


def trips_station_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each trip with point-in-time station attributes."""
    models = LiveModels(spark, data_dir)
    return routes.trips_station_as_of(
        models["fct_trips"], models["dim_stations_history"]
    )


def region_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly trips between regions."""
    models = LiveModels(spark, data_dir)
    return routes.region_flows(
        models["fct_trips"], backdate_station_versions(models["snp_stations"])
    )


def route_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station pairs with more trips in one direction than the other."""
    return routes.route_imbalance(LiveModels(spark, data_dir)["fct_trips"])


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 routes by trip count per month and rider type."""
    models = LiveModels(spark, data_dir)
    return routes.top_routes(models["fct_trips"], models.stations_among)


def route_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip duration percentiles for frequently used routes."""
    return routes.duration_percentiles(LiveModels(spark, data_dir)["fct_trips"])


def demand_profile_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand by season, hour and rider type, with all subtotals."""
    return demand.demand_profile(LiveModels(spark, data_dir)["rpt_trips_hourly"])


def demand_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average trips per weekday and hour."""
    return demand.weekday_hour_demand(LiveModels(spark, data_dir)["rpt_trips_hourly"])


def demand_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly trip counts, e-bike share and month-over-month growth per rider type."""
    models = LiveModels(spark, data_dir)
    last_batch = high_water_mark(models["raw_trips"], "_batch_month")
    return demand.monthly_trend(models["rpt_trips_hourly"], last_batch)


def unusual_demand_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily trip counts with the same weekday in the previous four weeks."""
    return demand.unusual_days(LiveModels(spark, data_dir)["rpt_trips_hourly"])


def bikes_in_use_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent trips per day."""
    return fleet.peak_bikes_in_use(LiveModels(spark, data_dir)["fct_trips"])


def unreturned_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unreturned and undocked bikes by start station and rider type."""
    return fleet.unreturned_bikes(LiveModels(spark, data_dir)["fct_trips"])


def dockless_ends_nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest operational station for each trip ending outside a dock."""
    models = LiveModels(spark, data_dir)
    return fleet.nearest_stations(models["trips_enriched"], models["stations_current"])


def station_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List station openings, attribute changes, removals and reappearances."""
    return network.station_change_log(LiveModels(spark, data_dir)["snp_stations"])


def network_capacity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stations, docks and chargers per region and day."""
    models = LiveModels(spark, data_dir)
    last_day = high_water_mark(models["raw_stations"], "_snapshot_date")
    return network.daily_capacity(models["snp_stations"], last_day)


def capacity_change_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare station traffic in the two weeks before and after each capacity change."""
    models = LiveModels(spark, data_dir)
    changes = network.station_change_log(models["snp_stations"])
    return network.capacity_change_effect(changes, models["fct_station_daily"])


def ebike_charging_need(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's top five candidate stations for a charger."""
    models = LiveModels(spark, data_dir)
    return network.charging_need(
        models["fct_station_daily"], models["stations_current"]
    )


def station_feed_usage_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations that are listed but unused, or used but not listed as operational."""
    models = LiveModels(spark, data_dir)
    return network.feed_usage_mismatch(
        models["fct_station_daily"], models["stg_stations"]
    )


def bike_drift_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of bikes across stations without rebalancing."""
    return connections.bike_drift(LiveModels(spark, data_dir)["fct_trips"])


def rebalancing_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into service zones by their highest-traffic connections."""
    return connections.service_zones(LiveModels(spark, data_dir)["fct_trips"])


def station_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of stations that mostly exchange bikes among themselves."""
    return connections.station_communities(LiveModels(spark, data_dir)["fct_trips"])


def ride_time_to_charging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest ride time from each station to a charging station."""
    models = LiveModels(spark, data_dir)
    return connections.ride_time_to_charging(
        models["fct_trips"], models["dim_stations"]
    )


def rebalancing_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan weekly bike moves between stations at most 1 km apart."""
    models = LiveModels(spark, data_dir)
    return rebalancing.weekly_moves(
        models["fct_station_daily"], models["stations_current"]
    )


def rebalancing_truck_tours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan daily truck tours that move bikes from surplus to deficit stations."""
    models = LiveModels(spark, data_dir)
    return rebalancing.truck_tours(
        models["fct_station_daily"], models["stations_current"]
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trip duration percentiles per month and rider type."""
    return estimates.duration_quantiles(LiveModels(spark, data_dir)["fct_trips"])


def approx_station_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct destinations per start station."""
    return estimates.station_reach(LiveModels(spark, data_dir)["fct_trips"])


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which routes account for at least 0.1% of all trips."""
    return estimates.heavy_routes(LiveModels(spark, data_dir)["fct_trips"])


def approx_distinct_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-batch and cumulative distinct rides and routes from stored sketches."""
    sketch_table = Table(
        spark, new_scratch_path(spark, "sketches"), estimates.BATCH_SKETCHES
    )
    estimates.update_sketches(sketch_table, LiveModels(spark, data_dir)["raw_trips"])
    return estimates.distinct_to_date(sketch_table.read())
