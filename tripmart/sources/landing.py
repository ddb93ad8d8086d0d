"""Readers for the landing folder, where deliveries are staged for ingestion.

Each source is stored either as individual files or, when there are many small ones, compacted into
a Parquet table with one row per file. Both layouts yield the same rows.

    trip_csv_files/[delivery=<n>/]YYYYMM/**/*.csv   or    trip_csv_files.parquet
    trip_archives/**/YYYYMM-*.zip                   or    trip_archives.parquet
    station_feeds/<area>/**/*.json                  or    station_feeds.parquet

An individual file's delivery time is its modification time. A stream processes each path only once,
so a redelivered file must land under its own `delivery=` folder.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.clock import utc_midnight
from tripmart.functions.text import base_name
from tripmart.operators.joins import semi_join
from tripmart.operators.materialize import materialize_with_stats
from tripmart.operators.ranking import keep_latest
from tripmart.sources.exports import (
    EXPORT_SCHEMAS,
    create_file_stream_reader,
    read_export,
    stream_export,
)
from tripmart.storage.files import Folder

# URI schemes that PyArrow can access from the executors, such as "file,hdfs,s3a". Trip files on
# these are read in chunks. Otherwise Spark reads each file as a single value, limited to 2 GiB.
STREAMED_SCHEMES_SETTING = "spark.tripmart.streamedSchemes"

_FILE_GLOBS = {
    "trip_csv_files": "*.csv",
    "trip_archives": "*.zip",
    "station_feeds": "*.json",
}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def read_landed(spark: SparkSession, landing: str, source: str) -> DataFrame:
    """Read all deliveries of a source: `trip_csv_files`, `trip_archives` or `station_feeds`."""
    if not Folder(spark, landing).has(source):
        return read_export(spark, landing, source)
    return _files_to_deliveries(
        spark.read.load(**_binary_file_options(landing, source)), landing, source
    )


def read_archives_for_month(
    spark: SparkSession, landing: str, month: date
) -> DataFrame:
    """Read one month's archives without opening those of other months."""
    source, prefix = "trip_archives", f"{month:%Y%m}-"
    if not Folder(spark, landing).has(source):
        return read_export(spark, landing, source).where(
            F.col("archive_name").startswith(prefix)
        )
    return _files_to_deliveries(
        spark.read.load(**_binary_file_options(landing, source, prefix)),
        landing,
        source,
    )


def read_feeds_after(spark: SparkSession, landing: str, day: date | None) -> DataFrame:
    """Read feed documents fetched after a UTC day (all if None). The scan skips older ones."""
    documents = read_landed(spark, landing, "station_feeds")
    if day is None:
        return documents
    return documents.where(
        F.col("fetched_at") >= utc_midnight(F.date_add(F.lit(day), 1))
    )


def stream_landed(
    spark: SparkSession,
    landing: str,
    source: str,
    files_per_delivery: int | None = None,
) -> DataFrame:
    """Return the same rows as `read_landed`, as a streaming DataFrame."""
    if not Folder(spark, landing).has(source):
        return stream_export(spark, landing, source, files_per_delivery)
    files = create_file_stream_reader(spark, files_per_delivery).load(
        **_binary_file_options(landing, source)
    )
    return _files_to_deliveries(files, landing, source)


def get_latest_deliveries(
    deliveries: DataFrame, name_col: str, time_col: str, id_col: str
) -> DataFrame:
    """Return the latest delivery per name by `time_col`, breaking ties on the unique `id_col`.

    Only these three columns are used for ranking, so file contents are never sorted.
    """
    latest = keep_latest(
        deliveries.select(name_col, time_col, id_col), [name_col], [time_col, id_col]
    )
    return semi_join(deliveries, materialize_with_stats(latest.select(id_col)), id_col)


def is_parquet_backed(deliveries: DataFrame) -> bool:
    """Return whether the deliveries come from a Parquet table rather than individual files."""
    return "uri" not in deliveries.columns


def get_uri_column(deliveries: DataFrame) -> Column:
    """Return the URI for opening deliveries without inline content, or null if Parquet-backed."""
    return F.lit(None).cast("string") if is_parquet_backed(deliveries) else F.col("uri")


def get_file_access_columns(spark: SparkSession, folder: str) -> list[Column]:
    """Return `content` and `uri` for binary files. `content` is null if tasks can open the URI."""
    streamed_schemes = spark.conf.get(STREAMED_SCHEMES_SETTING, "file").split(",")
    content = (
        F.lit(None)
        if Folder(spark, folder).scheme() in streamed_schemes
        else F.col("content")
    )
    return [
        content.cast("binary").alias("content"),
        F.col("_metadata.file_path").alias("uri"),
    ]


def _binary_file_options(landing: str, source: str, prefix: str = "") -> dict[str, str]:
    return {
        "path": f"{landing}/{source}",
        "format": "binaryFile",
        "schema": _BINARY_FILE_SCHEMA,
        "recursiveFileLookup": "true",
        "pathGlobFilter": prefix + _FILE_GLOBS[source],
    }


def _files_to_deliveries(files: DataFrame, landing: str, source: str) -> DataFrame:
    """Map individual files to the source's export schema: ID, name, timestamp and content.

    Trip files and archives can be large, so they also get a `uri`; see `get_file_access_columns`.
    """
    schema = EXPORT_SCHEMAS[source]
    name = _extract_delivery_name(F.substring_index("path", f"/{source}/", -1), source)
    always_inline = source == "station_feeds"
    content, *uri = (
        [F.col("content")]
        if always_inline
        else get_file_access_columns(files.sparkSession, landing)
    )
    export_columns = (
        F.xxhash64("path"),
        name,
        F.col("modificationTime"),
        content.cast(schema[-1].dataType),
    )
    return files.select(
        *(
            column.alias(alias)
            for column, alias in zip(export_columns, schema.names, strict=True)
        ),
        *uri,
    )


def _extract_delivery_name(relative_path: Column, source: str) -> Column:
    if source == "trip_csv_files":
        return F.regexp_replace(relative_path, "^delivery=[^/]*/", "")
    if source == "trip_archives":
        return base_name(relative_path)
    return F.substring_index(relative_path, "/", 1)
