"""Read monthly zip archives of trip CSV files."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.text import parse_month_prefix
from tripmart.sources.landing import get_latest_deliveries, get_uri_column
from tripmart.sources.pieces import CHUNK_BYTES, CHUNK_SCHEMA, chunk_archives
from tripmart.sources.trip_csv import split_chunks, parse_records


def read_archived_records(
    archives: DataFrame, piece_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read trip records from each archive's latest download; see `trip_csv.parse_records`.

    Names that do not start with `YYYYMM-` are ignored, as are macOS metadata and zips nested more
    than one level deep. Members are decompressed in chunks of about `piece_bytes`, so none has to
    fit in memory and large archives are parsed in parallel. A corrupt archive is treated as an
    empty file, which fails validation because it has no header.
    """
    monthly_archives = archives.where(
        parse_month_prefix(F.col("archive_name"), "-").isNotNull()
    )
    latest_archives = get_latest_deliveries(
        monthly_archives, "archive_name", "fetched_at", "archive_id"
    )
    read_chunks = partial(chunk_archives, piece_bytes=piece_bytes)
    input_df = latest_archives.select(
        "archive_name", "zip_bytes", get_uri_column(latest_archives)
    )
    return parse_records(
        split_chunks(input_df.mapInArrow(read_chunks, CHUNK_SCHEMA), "-")
    )
