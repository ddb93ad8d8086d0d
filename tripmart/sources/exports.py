"""Readers for Parquet exports, which store each table as a `<name>.parquet` file or directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tripmart import schemas
from tripmart.storage.files import Folder

EXPORT_SCHEMAS = {
    "raw_trips": schemas.RAW_TRIPS,
    "raw_stations": schemas.RAW_STATIONS,
    "stored_station_versions": schemas.STATION_VERSIONS,
    "trip_csv_files": schemas.TRIP_CSV_FILES,
    "trip_archives": schemas.TRIP_ARCHIVES,
    "station_feeds": schemas.STATION_FEEDS,
}


def get_export_path(folder: str, name: str) -> str:
    """Return the path of the named table in an export folder."""
    return f"{folder}/{name}.parquet"


def read_export(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an exported table with its declared schema."""
    return spark.read.schema(EXPORT_SCHEMAS[name]).parquet(
        get_export_path(folder, name)
    )


def stream_export(
    spark: SparkSession, folder: str, name: str, files_per_delivery: int | None = None
) -> DataFrame:
    """Read an exported table as a stream that picks up new files."""
    path = get_export_path(folder, name)
    if Folder(spark, folder).has_file(f"{name}.parquet"):
        # The file stream source rejects a single-file path, but accepts a glob that matches it.
        path = get_export_path(folder, f"{{{name}}}")
    return (
        create_file_stream_reader(spark, files_per_delivery)
        .schema(EXPORT_SCHEMAS[name])
        .parquet(path)
    )


def create_file_stream_reader(
    spark: SparkSession, files_per_delivery: int | None
) -> DataStreamReader:
    """Create a stream reader that ingests every new file, regardless of its modification time."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_delivery)
        if files_per_delivery
        else reader
    )
