"""Run each streaming job over all data in a directory, starting from empty tables."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.models.stations import backdate_station_versions
from tripmart.operators.history import with_text_bounds
from tripmart.plans.live import LiveModels
from tripmart.sources.exports import stream_export
from tripmart.sources.landing import stream_landed
from tripmart.storage.scratch import new_scratch_path
from tripmart.streaming.labels import StationLabelsJob
from tripmart.streaming.landed import StationFeedsJob, TripFilesJob
from tripmart.streaming.monitors import BatchQualityJob, DrainAlertsJob
from tripmart.streaming.rides import HourlyDemandJob, LatestTripsJob


def stream_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all landed trip files and return the trip fact table."""
    job = TripFilesJob(spark, new_scratch_path(spark, "trip-files"))
    return job.catch_up(stream_landed(spark, data_dir, "trip_csv_files"))


def stream_station_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all fetched feed documents and return the station history."""
    job = StationFeedsJob(spark, new_scratch_path(spark, "station-feeds"))
    return with_text_bounds(
        job.catch_up(stream_landed(spark, data_dir, "station_feeds"))
    )


def stream_latest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each ride."""
    job = LatestTripsJob(spark, new_scratch_path(spark, "latest-trips"))
    return job.catch_up(stream_export(spark, data_dir, "raw_trips"))


def stream_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly demand over deduplicated rides."""
    job = HourlyDemandJob(spark, new_scratch_path(spark, "hourly-demand"))
    return job.catch_up(stream_export(spark, data_dir, "raw_trips"))


def stream_station_drain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-hour sliding windows in which a station's net outflow was at least three bikes."""
    job = DrainAlertsJob(spark, new_scratch_path(spark, "drain-alerts"))
    return job.catch_up(stream_export(spark, data_dir, "raw_trips"))


def stream_batch_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null and negative-duration counts for each monthly batch."""
    job = BatchQualityJob(spark, new_scratch_path(spark, "batch-quality"))
    return job.catch_up(stream_export(spark, data_dir, "raw_trips"))


def stream_trips_station_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every trip record with its start station's attributes as of the start time."""
    history = backdate_station_versions(LiveModels(spark, data_dir)["snp_stations"])
    job = StationLabelsJob(spark, new_scratch_path(spark, "station-labels"), history)
    return job.catch_up(stream_export(spark, data_dir, "raw_trips"))
