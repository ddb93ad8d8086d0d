"""Queries that train models on a data folder's raw tables, holding out the latest month."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.analytics.flows import hourly_flow_profile
from tripmart.learning import clusters, forecasts, trip_models
from tripmart.operators.periods import high_water_mark
from tripmart.plans.live import LiveModels
from tripmart.storage.scratch import new_scratch_path
from tripmart.storage.table import Table


def predict_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted trip durations in minutes for the latest batch."""
    trips = LiveModels(spark, data_dir)["fct_trips"]
    return trip_models.predict_durations(
        trips, new_scratch_path(spark, "duration-model")
    )


def predict_rider_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the casual-rider probability for the latest batch and all unlabelled trips."""
    trips = LiveModels(spark, data_dir)["fct_trips"]
    return trip_models.predict_rider_types(
        trips, new_scratch_path(spark, "rider-model")
    )


def forecast_station_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily flows per station for the latest month."""
    models = LiveModels(spark, data_dir)
    month = high_water_mark(models["raw_trips"], "_batch_month")
    table = Table(
        spark, new_scratch_path(spark, "station-forecast"), forecasts.STATION_FORECAST
    )
    table.overwrite(
        forecasts.forecast_station_flows(models["fct_station_daily"], month)
    )
    return table.read()


def forecast_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual network-wide hourly trips for the latest month."""
    models = LiveModels(spark, data_dir)
    month = high_water_mark(models["raw_trips"], "_batch_month")
    table = Table(
        spark, new_scratch_path(spark, "demand-forecast"), forecasts.DEMAND_FORECAST
    )
    table.overwrite(forecasts.forecast_hourly_demand(models["rpt_trips_hourly"], month))
    return table.read()


def station_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster busy stations by their weekday usage profile."""
    profile = hourly_flow_profile(LiveModels(spark, data_dir)["trips_enriched"])
    centres_table = Table(
        spark, new_scratch_path(spark, "cluster-centres"), clusters.CLUSTER_CENTRES
    )
    return clusters.cluster_stations(
        clusters.weekday_usage_profiles(profile), centres_table
    )
