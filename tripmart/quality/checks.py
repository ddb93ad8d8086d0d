"""Generic data quality checks. Each returns its violations, so an empty result is a pass."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions import text
from tripmart.models.trips import explode_station_ids
from tripmart.operators.combine import repeat_rows, union_all
from tripmart.operators.sieve import BloomFilter, find_duplicate_hashes, short_hash

ALL_ROWS = "all rows"


def is_missing(column: str, where: str | None = None) -> Column:
    """Return whether the column is null in a row that matches the SQL condition `where`."""
    return F.col(column).isNull() & F.expr(where or "true")


def is_below(column: str, minimum: float) -> Column:
    """Return whether the column is less than `minimum`. Nulls do not match."""
    return F.col(column) < minimum


def not_null(rows: DataFrame, column: str, where: str | None = None) -> DataFrame:
    """Return the rows that have a null `column` and match the SQL condition `where`."""
    return rows.where(is_missing(column, where))


def accepted_range(rows: DataFrame, column: str, minimum: float) -> DataFrame:
    """Return the rows with a value below `minimum`."""
    return rows.where(is_below(column, minimum))


def count_values(rows: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Count the rows per value of each column in a single scan, using grouping sets.

    Each result row has one column's value and its `rows_cnt`; the other columns are null.
    """
    grouped = rows.groupingSets([[name] for name in column_names], *column_names)
    return grouped.agg(F.count("*").alias("rows_cnt"))


def accepted_values(
    rows: DataFrame, column: str, values: Collection[str], times: str | None = None
) -> DataFrame:
    """Return the non-null values that are not in `values`, each with its `rows_cnt`.

    For pre-aggregated input, `times` names the column that holds the row counts.
    """
    return _count_by_key(rows.where(~F.col(column).isin(*values)), [column], times)


def unique(rows: DataFrame, column: str) -> DataFrame:
    """Return the duplicate non-null values, each with its `rows_cnt`."""
    return unique_combination(rows.where(F.col(column).isNotNull()), [column])


def unique_by_hash(rows: DataFrame, column: str) -> DataFrame:
    """Run `unique` on a large table, prefiltering by duplicate hash to reduce the shuffle."""
    candidates, _ = BloomFilter(find_duplicate_hashes(rows, column)).split(
        rows, short_hash(column)
    )
    return unique(candidates, column)


def unique_combination(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the duplicate keys, each with its `rows_cnt`. Nulls are treated as equal."""
    return _count_by_key(rows, key).where(F.col("rows_cnt") > 1)


def relationships(
    child: DataFrame,
    parent: DataFrame,
    column: str,
    field: str,
    times: str | None = None,
) -> DataFrame:
    """Return the non-null child `column` values missing from the parent `field`, with `rows_cnt`.

    The child is aggregated to distinct values first, which keeps the join small and avoids skew.
    See `accepted_values` for `times`.
    """
    key_counts = _count_by_key(child.where(F.col(column).isNotNull()), [column], times)
    return key_counts.join(
        parent.select(F.col(field).alias(column)), column, "left_anti"
    )


def mutually_exclusive_ranges(
    rows: DataFrame, key: str, lower: str, upper: str
) -> DataFrame:
    """Return the ranges of each key that are `inverted`, `empty` or `overlap` the next one.

    Gaps and adjacent ranges are allowed. The result includes `next_<lower>` and `problem`.
    Duplicate ranges are aggregated first, so each window partition has only distinct ranges.
    """
    next_lower = f"next_{lower}"
    window = Window.partitionBy(key).orderBy(lower, upper)
    ranges = _count_by_key(rows, [key, lower, upper]).withColumn(
        "_next", F.lead(lower).over(window)
    )
    # Among duplicates, compare the last row with the next range and the rest with their own range.
    last_copy = F.struct(
        F.col("_next").alias(next_lower), F.lit(1).cast("long").alias("times")
    )
    other_copies = F.struct(
        F.col(lower).alias(next_lower), (F.col("rows_cnt") - 1).alias("times")
    )
    problem = (
        F.when(F.col(upper) < F.col(lower), "inverted")
        .when(F.col(upper) == F.col(lower), "empty")
        .when(F.col(upper) > F.col(next_lower), "overlap")
    )
    range_pairs = ranges.select(
        key, lower, upper, F.inline(F.array(last_copy, other_copies))
    )
    violations = range_pairs.withColumn("problem", problem).where(
        F.col("problem").isNotNull()
    )
    return repeat_rows(violations, F.col("times")).drop("times")


def null_proportion(
    rows: DataFrame,
    thresholds: Mapping[str, float],
    group_by: str | None = None,
    overall: bool = False,
) -> DataFrame:
    """Return the columns and groups whose null rate exceeds the column's threshold, in one scan.

    Checking by group prevents good batches from masking a bad one. The whole table is checked,
    as the group `all rows`, if `group_by` is omitted or `overall` is set.
    """
    group_key = F.col(group_by) if group_by else F.lit(ALL_ROWS)
    null_counts = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(is_missing(name)).alias("null_cnt"),
        )
        for name in thresholds
    )
    group_counts = rows.groupBy(group_key.alias("group_value")).agg(
        F.count("*").alias("total_cnt"), F.array(*null_counts).alias("nulls")
    )
    counts = group_counts.select(
        F.col("group_value").cast("string"), "total_cnt", F.inline("nulls")
    )
    if group_by and overall:
        with_overall = counts.withColumn(
            "group_value", F.explode(F.array("group_value", F.lit(ALL_ROWS)))
        )
        counts = with_overall.groupBy("column_name", "group_value").agg(
            F.sum("total_cnt").alias("total_cnt"), F.sum("null_cnt").alias("null_cnt")
        )
    threshold_map = F.map_from_arrays(
        F.lit(list(thresholds)), F.lit(list(thresholds.values()))
    )
    null_rate = F.try_divide("null_cnt", "total_cnt").alias("null_proportion")
    null_rates = counts.select(
        "column_name", "group_value", "total_cnt", "null_cnt", null_rate
    )
    return null_rates.where(
        F.col("null_proportion") > threshold_map[F.col("column_name")]
    )


def find_unrepaired_station_ids(trips: DataFrame) -> DataFrame:
    """Return the short station ids that also appear in the trips with a trailing zero."""
    station_id = F.col("station_id")
    id_variants = explode_station_ids(trips).where(
        text.is_short_id(station_id) | text.is_padded_id(station_id)
    )
    short_id = F.when(text.is_short_id(station_id), station_id).otherwise(
        text.unpad_station_id(station_id)
    )
    unrepaired_ids = unique(
        id_variants.distinct().select(short_id.alias("station_id")), "station_id"
    )
    return unrepaired_ids.select("station_id")


def compare_totals(
    report: DataFrame, fact: DataFrame, measure: str | None = None
) -> DataFrame:
    """Return one row comparing the report's row count, or `measure` sum, to the fact row count."""
    report_values = report.select(
        (F.col(measure) if measure else F.lit(1)).alias("in_report")
    )
    totals = union_all([report_values, fact.select(F.lit(1).alias("in_fact"))]).agg(
        F.zeroifnull(F.sum("in_report")).alias("report_cnt"),
        F.count("in_fact").alias("fact_cnt"),
    )
    return totals.withColumn("is_reconciled", F.col("report_cnt") == F.col("fact_cnt"))


def find_total_mismatch(
    report: DataFrame, fact: DataFrame, measure: str | None = None
) -> DataFrame:
    """Return the `compare_totals` row on a mismatch, e.g. if a join dropped or duplicated rows."""
    return compare_totals(report, fact, measure).where(~F.col("is_reconciled"))


def _count_by_key(
    rows: DataFrame, key: Sequence[str], times: str | None = None
) -> DataFrame:
    return rows.groupBy(*key).agg(
        (F.sum(times) if times else F.count("*")).alias("rows_cnt")
    )
