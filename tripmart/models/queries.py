"""Standalone queries that build each model from the raw tables in a data directory.

Persisted models are written to a scratch warehouse under their contracts and read back. Validity
bounds are returned as strings.
"""

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators.history import with_text_bounds
from tripmart.plans.incremental import update_deduplicated_trips
from tripmart.plans.live import LiveModels
from tripmart.plans.warehouse import create_scratch_warehouse


def stg_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all source trip records with UTC timestamps."""
    return LiveModels(spark, data_dir)["stg_trips"]


def stg_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all station listings, keyed by the station ID used in trip data."""
    return LiveModels(spark, data_dir)["stg_stations"]


def trips_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each ride, with repaired station IDs."""
    table = create_scratch_warehouse(spark).table("trips_deduplicated")
    update_deduplicated_trips(table, stg_trips(spark, data_dir))
    return table.read()


def trips_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips enriched with duration, distance and flags."""
    return LiveModels(spark, data_dir)["trips_enriched"]


def stations_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations in the latest snapshot."""
    return LiveModels(spark, data_dir)["stations_current"]


def stations_from_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stations referenced in trip data."""
    return LiveModels(spark, data_dir).published("stations_from_trips")


def snp_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 station history across all snapshots."""
    return with_text_bounds(LiveModels(spark, data_dir).published("snp_stations"))


def fct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip fact table."""
    return LiveModels(spark, data_dir).published("fct_trips")


def fct_station_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return departure and arrival counts per station and day."""
    return LiveModels(spark, data_dir).published("fct_station_daily")


def dim_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current station dimension."""
    return LiveModels(spark, data_dir).published("dim_stations")


def dim_stations_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station dimension for point-in-time joins."""
    return with_text_bounds(
        LiveModels(spark, data_dir).published("dim_stations_history")
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension, extending one year past the latest trip load."""
    return LiveModels(spark, data_dir).published("dim_date")


def rpt_trips_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly demand report."""
    return LiveModels(spark, data_dir).published("rpt_trips_hourly")


def rpt_station_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily station rebalancing report."""
    return LiveModels(spark, data_dir).published("rpt_station_daily")
