"""Audits of landed archives and feeds, to run before or after a load."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.clock import date_range
from tripmart.functions.text import parse_month_prefix
from tripmart.operators.materialize import materialize_with_stats
from tripmart.sources.station_feed import parse_station_feeds
from tripmart.sources.trip_archives import read_archived_records


def summarize_archives(archives: DataFrame) -> DataFrame:
    """Summarize the latest download of each monthly archive, to show which need refetching.

    `faults_cnt` counts malformed records, headers with missing columns, and corruption of the
    archive itself. `blocks_month` is true if there are any.
    """
    download_counts = archives.groupBy("archive_name").agg(
        F.count("*").alias("downloads_cnt")
    )
    month = parse_month_prefix(F.col("archive_name"), "-")
    records = read_archived_records(archives)
    record_counts = records.groupBy(
        F.substring_index("file_path", "/", 1).alias("archive_name")
    ).agg(
        F.count_if(F.col("record_number") > 0).alias("records_cnt"),
        F.count_if("is_faulty").alias("faults_cnt"),
    )
    return (
        download_counts.where(month.isNotNull())
        .join(record_counts, "archive_name", "left")
        .select(
            month.alias("_batch_month"),
            "archive_name",
            "downloads_cnt",
            F.zeroifnull("records_cnt").alias("records_cnt"),
            F.zeroifnull("faults_cnt").alias("faults_cnt"),
            (F.zeroifnull("faults_cnt") > 0).alias("blocks_month"),
        )
    )


def compute_feed_coverage(documents: DataFrame) -> DataFrame:
    """Return the daily status of each area's feed since its first fetch.

    `status` is `listed`, `empty`, `unreadable` or `not_fetched`. If other areas are listed on a day
    when this one is not, the station history treats its `last_listed_cnt` stations as removed.
    """
    key = ["feed_area", "_snapshot_date"]
    valid_fetch_order = F.when(
        F.col("problem").isNull(), F.struct("fetched_at", "fetch_id")
    )
    fetches = parse_station_feeds(documents).select(
        *key,
        "problem",
        valid_fetch_order.alias("read_at"),
        F.size("stations").cast("long").alias("listed")
    )
    daily_stats = materialize_with_stats(
        fetches.groupBy(key).agg(
            F.count("*").alias("fetches_cnt"),
            F.count("problem").alias("rejected_cnt"),
            F.max_by("listed", "read_at").alias("stations_cnt"),
        ),
        last_day=F.max("_snapshot_date"),
    )
    dates = date_range(F.min("_snapshot_date"), F.lit(daily_stats.metrics["last_day"]))
    area_dates = daily_stats.rows.groupBy("feed_area").agg(dates.alias("days"))
    date_spine = area_dates.select(
        "feed_area", F.explode("days").alias("_snapshot_date")
    )

    station_count = F.col("stations_cnt")
    status = (
        F.when(station_count > 0, "listed")
        .when(station_count == 0, "empty")
        .when(F.col("fetches_cnt") > 0, "unreadable")
        .otherwise("not_fetched")
    )
    window = Window.partitionBy("feed_area").orderBy("_snapshot_date")
    last_listed_count = F.last(F.nullifzero(station_count), ignorenulls=True).over(
        window
    )
    joined = date_spine.join(daily_stats.rows, key, "left")
    coverage = joined.withColumns(
        {"status": status, "last_listed_cnt": last_listed_count}
    )
    return coverage.drop("stations_cnt").fillna(0)
