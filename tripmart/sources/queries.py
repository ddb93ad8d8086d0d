"""Queries that load a landing folder into the raw tables of a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.plans import loads
from tripmart.plans.warehouse import create_scratch_warehouse
from tripmart.sources.landing import read_landed
from tripmart.sources.trip_csv import get_latest_trip_files, find_trip_file_faults


def load_trip_archives(spark: SparkSession, landing: str) -> DataFrame:
    """Load and return the raw trips for all months whose zip archives are valid."""
    table = create_scratch_warehouse(spark).raw_table("raw_trips")
    loads.load_trip_archives(read_landed(spark, landing, "trip_archives"), table)
    return table.read()


def load_trip_csv_files(spark: SparkSession, landing: str) -> DataFrame:
    """Load and return the raw trips for all months whose CSV files are valid."""
    table = create_scratch_warehouse(spark).raw_table("raw_trips")
    loads.load_trip_csv_files(read_landed(spark, landing, "trip_csv_files"), table)
    return table.read()


def trip_csv_faults(spark: SparkSession, landing: str) -> DataFrame:
    """Return every validation error that prevents a month of CSV files from loading."""
    return find_trip_file_faults(
        get_latest_trip_files(read_landed(spark, landing, "trip_csv_files"))
    )


def load_station_feeds(spark: SparkSession, landing: str) -> DataFrame:
    """Load and return the raw station snapshots from the fetched feed documents."""
    warehouse = create_scratch_warehouse(spark)
    table = warehouse.raw_table("raw_stations")
    documents = read_landed(spark, landing, "station_feeds")
    loads.load_station_feeds(documents, table, warehouse.rejected_feeds())
    return table.read()
