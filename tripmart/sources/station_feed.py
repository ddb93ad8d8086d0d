"""Parse station feed documents in the GBFS `station_information` format."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, VariantType

from tripmart import schemas
from tripmart.functions.clock import utc_date
from tripmart.operators.ranking import keep_latest
from tripmart.schemas import BOOLEAN, DATE, DOUBLE, TIMESTAMP, LONG, STRING, columns

FETCH_SCHEMA = columns(
    fetch_id=LONG,
    feed_area=STRING,
    fetched_at=TIMESTAMP,
    _snapshot_date=DATE,
    problem=STRING,
)

_TEXT_FIELDS = [
    field.name for field in schemas.STATION_LISTING if field.dataType == STRING
]

# Match unquoted numbers in string fields so they can be quoted before parsing, which would
# otherwise drop their zeros. Any character of the key may be written as a Unicode escape.
_TEXT_KEY_PATTERN = "|".join(
    "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in name)
    for name in _TEXT_FIELDS
)
_UNQUOTED_NUMBER_PATTERN = (
    rf'("(?:{_TEXT_KEY_PATTERN})"\s*:\s*)(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)'
)

# Spark coerces any value to a string, even an object, but will not read 20.0 or "20" as an integer.
# Fields are therefore read as variants and accepted if they cast losslessly to the column type.
_VARIANT_LISTING_SCHEMA = columns(
    **dict.fromkeys(schemas.STATION_LISTING.names, VariantType())
)
_FEED_SCHEMA = columns(
    last_updated=DOUBLE, data=columns(stations=ArrayType(_VARIANT_LISTING_SCHEMA))
)

# Spark ignores anything after the first JSON value. To detect trailing content, each document is
# parsed inside an envelope that ends with a sentinel field, and the original text is also wrapped
# in an array whose length is checked. No trailing content can pass both checks.
_ENVELOPE_SCHEMA = columns(feed=_FEED_SCHEMA, is_whole=BOOLEAN, _malformed=STRING)
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "_malformed",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Years 1 through 9999, in epoch seconds.
_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)


def snapshot_date() -> Column:
    """Return the UTC date a document was fetched. The feed's own timestamp is never used."""
    return utc_date(F.col("fetched_at"))


def parse_station_feeds(documents: DataFrame) -> DataFrame:
    """Parse each document into the `FETCH_SCHEMA` columns, `_feed_last_updated` and `stations`.

    `problem` is null for valid documents. Otherwise it is `malformed` (invalid JSON, or a value
    that does not match its column type) or `no_station_list`, and `stations` is null.
    """
    quoted_json = F.regexp_replace("feed_json", _UNQUOTED_NUMBER_PATTERN, '$1"$2"')
    envelope = F.concat(F.lit('{"feed": '), quoted_json, F.lit(', "is_whole": true}'))
    parsed_df = documents.hint("rebalance").withColumn(
        "parsed", F.from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
    )
    stations = F.col("parsed.feed.data.stations")
    last_updated = F.col("parsed.feed.last_updated")
    json_array = F.concat(F.lit("["), "feed_json", F.lit(", 0]"))
    is_single_value = F.json_array_length(json_array).eqNullSafe(2)
    rejection_reason = (
        F.when(F.col("parsed._malformed").isNotNull() | ~is_single_value, "malformed")
        .when(
            F.col("parsed.is_whole").isNull() | ~last_updated.between(*_EPOCH_RANGE),
            "malformed",
        )
        .when(stations.isNull(), "no_station_list")
        .when(F.exists("listings", F.isnull), "malformed")
    )
    is_valid = F.col("problem").isNull()
    typed_df = parsed_df.withColumn("listings", F.transform(stations, _parse_listing))
    return typed_df.withColumn("problem", rejection_reason).select(
        "fetch_id",
        "feed_area",
        "fetched_at",
        snapshot_date().alias("_snapshot_date"),
        "problem",
        F.when(is_valid, F.timestamp_seconds(last_updated)).alias("_feed_last_updated"),
        F.when(is_valid, F.col("listings")).alias("stations"),
    )


def get_latest_valid_documents(parsed_df: DataFrame) -> DataFrame:
    """Return the latest valid document per area and day, even if its station list is empty."""
    valid_df = parsed_df.where(F.col("problem").isNull())
    return keep_latest(
        valid_df, ["feed_area", "_snapshot_date"], ["fetched_at", "fetch_id"]
    )


def flatten_station_feeds(parsed_df: DataFrame) -> DataFrame:
    """Explode feeds into one row per station, with the feed timestamp and snapshot date."""
    return parsed_df.select(
        F.inline("stations"), "_feed_last_updated", "_snapshot_date"
    )


def _parse_listing(station: Column) -> Column:
    """Cast a station to a typed struct, or return null if it is not an object or a cast fails."""
    schema = schemas.STATION_LISTING
    typed_station = F.struct(
        *(_try_cast_variant(station[f.name], f.dataType).alias(f.name) for f in schema)
    )

    def null_if_invalid(values: Column) -> Column:
        is_valid = station.isNotNull()
        for name in schema.names:
            raw_value = station[name]
            is_valid &= (
                values[name].isNotNull()
                | raw_value.isNull()
                | F.is_variant_null(raw_value)
            )
        return F.when(is_valid, values)

    return F.transform(F.array(typed_station), null_if_invalid)[0]


def _try_cast_variant(value: Column, data_type: DataType) -> Column:
    """Cast a variant to `data_type`, or return null if it cannot be cast losslessly."""
    text = value.try_cast("string")
    if data_type == STRING:
        return F.when(F.schema_of_variant(value) == "STRING", text)
    if data_type == BOOLEAN:
        return F.when(text.rlike(r"(?i)^(true|false|1|0)\z"), text.try_cast(data_type))
    if data_type == LONG:
        number = text.try_cast("decimal(38, 19)")
        return F.when(number % 1 == 0, number.try_cast(data_type))
    return F.when(F.abs(text.try_cast(data_type)) < math.inf, text.try_cast(data_type))
