"""Strict parsing and validation of trip CSV files.

Spark's CSV reader assumes one column order for all files in a scan and does not number records.
Trip files vary in column order, and errors must be traceable to a record. This module therefore
splits records and fields with built-in string functions and maps columns by each file's header.
"""

import math
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tripmart import schemas
from tripmart.functions.text import parse_month_prefix
from tripmart.sources.landing import (
    is_parquet_backed,
    get_latest_deliveries,
    get_uri_column,
)
from tripmart.sources.pieces import (
    FIELD_PATTERN,
    CHUNK_BYTES,
    CHUNK_SCHEMA,
    RECORD_PATTERN,
    chunk_csv_files,
)

# The first record may follow a byte-order mark.
_RECORD_CAPTURE_PATTERN = rf"(?:\A\uFEFF)?+({RECORD_PATTERN})"

# Accepted formats. A plain cast would also accept dates without a time, UTC offsets and NaN.
_TYPE_PATTERNS = {
    schemas.TIMESTAMP_NTZ: r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?\z",
    schemas.DOUBLE: r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z",
}
_TYPED_FIELDS = [
    field for field in schemas.TRIP_RECORD if field.dataType in _TYPE_PATTERNS
]

# Each month is salted into this many buckets, which AQE may coalesce or split further.
_SALT_BUCKETS_PER_MONTH = 8


def filter_trip_files(deliveries: DataFrame) -> DataFrame:
    """Filter deliveries to trip CSV files and derive `_batch_month` from the path prefix."""
    path = F.col("file_path")
    with_month = deliveries.withColumn("_batch_month", parse_month_prefix(path, "/"))
    return with_month.where(
        F.col("_batch_month").isNotNull()
        & path.endswith(".csv")
        & ~path.contains("/__MACOSX/")
    )


def get_latest_trip_files(deliveries: DataFrame) -> DataFrame:
    """Deduplicate trip files by path, keeping the latest delivery."""
    return get_latest_deliveries(
        filter_trip_files(deliveries), "file_path", "landed_at", "file_id"
    )


def read_trip_records(files: DataFrame, piece_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Parse the output of `filter_trip_files` into the rows described in `parse_records`.

    Only finding record boundaries is sequential; the rest of a file's parsing runs in parallel.
    Individual files are read in chunks of about `piece_bytes`, so none has to fit in memory.
    """
    return parse_records(_chunk_and_split_files(files, piece_bytes))


def split_chunks(chunks: DataFrame, separator: str) -> DataFrame:
    """Repartition chunks and split them into records. Paths start with `YYYYMM` and `separator`."""
    with_month = chunks.withColumn(
        "_batch_month", parse_month_prefix(F.col("file_path"), separator)
    )
    repartitioned_df = _repartition_by_month(
        with_month, F.xxhash64("file_path", "records_before")
    )
    return _split_records(repartitioned_df, F.col("records_before"))


def _repartition_by_month(df: DataFrame, salt: Column) -> DataFrame:
    """Rebalance by month and salt bucket, keeping months mostly in separate partitions."""
    salted_df = df.withColumn("_lane", F.pmod(salt, F.lit(_SALT_BUCKETS_PER_MONTH)))
    return salted_df.hint("rebalance", "_batch_month", "_lane").drop("_lane")


def _split_records(files: DataFrame, record_offset: Column) -> DataFrame:
    """Split files into raw records, each with its header's column positions and field count."""
    with_header = files.withColumn(
        "_header", _fields(F.regexp_extract("csv_text", _RECORD_CAPTURE_PATTERN, 1))
    )
    positions = [
        F.array_position("_header", name) - 1 for name in schemas.TRIP_RECORD.names
    ]
    with_layout = with_header.withColumns(
        {
            "_positions": F.array(positions).cast("array<int>"),
            "_width": F.size("_header"),
        }
    )
    exploded_records = F.posexplode_outer(
        F.regexp_extract_all("csv_text", F.lit(_RECORD_CAPTURE_PATTERN))
    )
    record_index = F.zeroifnull("_number").cast("long")
    records = with_layout.select("*", exploded_records.alias("_number", "_text"))
    return records.where((record_index > 0) | (record_offset == 0)).select(
        "_batch_month",
        "file_path",
        "_positions",
        "_width",
        (record_index + record_offset).alias("record_number"),
        "_text",
    )


def parse_records(raw_records: DataFrame) -> DataFrame:
    """Parse raw CSV records into typed trip records.

    Each row has the trip columns plus `_batch_month`, `file_path`, `record_number` and `is_faulty`.
    Every file also yields a row with record number 0, which represents its header, not a trip.
    """
    typed_columns = {
        f"_typed_{field.name}": _cast_field(field) for field in _TYPED_FIELDS
    }
    has_invalid_value = reduce(
        or_,
        (
            F.col(f.name).isNotNull() & F.col(f"_typed_{f.name}").isNull()
            for f in _TYPED_FIELDS
        ),
    )
    is_faulty = F.when(_is_header(), _has_missing_columns()).otherwise(
        ~_has_missing_columns() & (F.col("_is_ragged") | has_invalid_value)
    )
    trip_columns = (
        (
            F.col(f"_typed_{field.name}").alias(field.name)
            if field in _TYPED_FIELDS
            else field.name
        )
        for field in schemas.TRIP_RECORD
    )
    records = _add_text_columns(raw_records).withColumns(typed_columns)
    return records.select(
        "_batch_month",
        "file_path",
        "record_number",
        is_faulty.alias("is_faulty"),
        *trip_columns,
    )


def find_trip_file_faults(files: DataFrame) -> DataFrame:
    """Return one row per missing column, field count mismatch and invalid value.

    Files with missing columns and records with the wrong field count are not validated further.
    """

    def build_fault(
        condition: Column,
        name: str | None,
        fault_type: str,
        bad_text: Column | None = None,
    ) -> Column:
        details = F.struct(
            F.lit(name).cast("string").alias("column_name"),
            F.lit(fault_type).alias("fault"),
            F.lit(bad_text).cast("string").alias("bad_text"),
        )
        return F.when(condition, details)

    missing_column_faults = [
        build_fault(F.col("_positions")[index] < 0, name, "missing_column")
        for index, name in enumerate(schemas.TRIP_RECORD.names)
    ]
    bad_value_faults = [
        build_fault(
            F.col(f.name).isNotNull() & _cast_field(f).isNull(),
            f.name,
            "bad_value",
            F.col(f.name),
        )
        for f in _TYPED_FIELDS
    ]
    faults = (
        F.when(_is_header(), F.array(missing_column_faults))
        .when(_has_missing_columns(), F.array())
        .when(
            F.col("_is_ragged"), F.array(build_fault(F.lit(True), None, "field_count"))
        )
        .otherwise(F.array(bad_value_faults))
    )
    exploded_faults = F.inline(F.array_compact(faults))
    return _add_text_columns(_chunk_and_split_files(files)).select(
        "file_path", "record_number", exploded_faults
    )


def _chunk_and_split_files(
    files: DataFrame, piece_bytes: int = CHUNK_BYTES
) -> DataFrame:
    if is_parquet_backed(files):
        return _repartition_by_month(
            _split_records(files, F.lit(0)), F.col("record_number")
        )
    read_chunks = partial(chunk_csv_files, piece_bytes=piece_bytes)
    input_df = files.select("file_path", "csv_text", get_uri_column(files))
    return split_chunks(input_df.mapInArrow(read_chunks, CHUNK_SCHEMA), "/")


def _add_text_columns(raw_records: DataFrame) -> DataFrame:
    """Add the trip columns as strings, converting empty fields to null."""
    text_columns = {
        name: F.nullif(F.get("_fields", F.col("_positions")[index]), F.lit(""))
        for index, name in enumerate(schemas.TRIP_RECORD.names)
    }
    with_fields = raw_records.withColumn("_fields", _fields(F.col("_text")))
    return with_fields.withColumns(
        {**text_columns, "_is_ragged": F.size("_fields") != F.col("_width")}
    )


def _fields(record: Column) -> Column:
    # An unclosed quote consumes the appended comma, leaving the record one field short.
    matched_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({FIELD_PATTERN}),")
    )
    split_fields = F.split(record, ",")
    return F.when(
        record.contains('"'), F.transform(matched_fields, _unquote)
    ).otherwise(split_fields)


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
        field
    )


def _cast_field(field: StructField) -> Column:
    text = F.col(field.name)
    value = F.when(
        text.rlike(_TYPE_PATTERNS[field.dataType]), text.try_cast(field.dataType)
    )
    if field.dataType == schemas.DOUBLE:
        return F.nullif(F.nullif(value, F.lit(math.inf)), F.lit(-math.inf))
    return value


def _is_header() -> Column:
    return F.col("record_number") == 0


def _has_missing_columns() -> Column:
    return F.array_contains("_positions", -1)
