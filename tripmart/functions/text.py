"""String expressions for station ids, file paths and label lists."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Match a station id with one decimal place, without and with a trailing zero. Some exports treat
# ids as numbers and drop the zero. `\z` is used because `$` also matches before a final newline.
SHORT_ID = r"^[0-9]+\.[0-9]\z"
PADDED_ID = r"^[0-9]+\.[0-9]0\z"


def is_short_id(station_id: Column) -> Column:
    """Check whether the id has one decimal place and so may have lost a trailing zero."""
    return station_id.like("%._") & station_id.rlike(SHORT_ID)


def is_padded_id(station_id: Column) -> Column:
    """Check whether the id has a trailing zero that a numeric export could drop."""
    return station_id.endswith("0") & station_id.rlike(PADDED_ID)


def pad_station_id(station_id: Column) -> Column:
    """Append a trailing zero to the id."""
    return F.concat(station_id, F.lit("0"))


def unpad_station_id(station_id: Column) -> Column:
    """Remove the last character of the id."""
    return F.left(station_id, F.length(station_id) - 1)


def base_name(path: Column) -> Column:
    """Return the last component of a slash-separated path."""
    return F.substring_index(path, "/", -1)


def parse_month_prefix(name: Column, separator: str) -> Column:
    """Parse a leading `YYYYMM` and `separator` into the month's first day; null if no match."""
    has_month = name.rlike(f"^(?!0000)[0-9]{{4}}(0[1-9]|1[0-2]){separator}")
    year = name.substr(1, 4).try_cast("int")
    month = name.substr(5, 2).try_cast("int")
    return F.make_date(year, F.when(has_month, month), F.lit(1))


def concat_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels whose condition is true as a comma-separated string, preserving order."""
    return F.concat_ws(
        ",", *(F.when(condition, label) for label, condition in conditions.items())
    )
