"""Check definitions for each model, and a runner that combines selected checks into one query."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import cache, partial, reduce
from operator import or_
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.models.reports import DEMAND_GRAIN
from tripmart.models.trips import BIKE_TYPES, CLASSIC, RIDER_TYPES
from tripmart.operators.combine import union_all
from tripmart.operators.literals import create_literal_df
from tripmart.operators.materialize import checkpoint
from tripmart.quality import checks
from tripmart.schemas import LONG, STRING, columns

_CHECK_ID_COLUMNS = ("model_name", "check_name", "column_name")
CHECK_RESULT_SCHEMA = columns(
    **dict.fromkeys(_CHECK_ID_COLUMNS, STRING), failures_cnt=LONG
)

# Maximum null rate per column within a batch of trips. Some nulls are expected because of
# dockless e-bikes and unreturned bikes.
NULL_RATE_THRESHOLDS = {
    "start_station_id": 0.005,
    "end_station_id": 0.02,
    "distance_km": 0.02,
}

# Placeholder column name for multi-column and table-level checks.
WHOLE_ROW = "*"


class ModelProvider(Protocol):
    """Provides model DataFrames by name, either from a warehouse or computed on demand."""

    spark: SparkSession

    def __getitem__(self, name: str) -> DataFrame: ...


@dataclass(frozen=True)
class Check:
    """A data quality check on a model.

    A row-level check sets `offends`, which builds a predicate matching invalid rows. Other checks
    set `violations`, which takes the model's DataFrame followed by those of the models in `needs`.
    Each violation counts as one failure, unless `weight` names a column with the failure count.
    If `about_values` is set, the check receives its column's value counts instead of the rows.
    """

    model: str
    name: str
    column: str
    offends: Callable[[], Column] | None = None
    violations: Callable[..., DataFrame] | None = None
    needs: tuple[str, ...] = ()
    weight: str | None = None
    about_values: bool = False


def _not_null(model: str, *column_names: str, where: str | None = None) -> list[Check]:
    return [
        Check(model, "not_null", name, partial(checks.is_missing, name, where))
        for name in column_names
    ]


def _non_negative(model: str, column: str) -> Check:
    return Check(model, "accepted_range", column, partial(checks.is_below, column, 0))


def _accepted_values(model: str, column: str, values: Collection[str]) -> Check:
    find_violations = partial(
        checks.accepted_values, column=column, values=values, times="rows_cnt"
    )
    return Check(
        model, "accepted_values", column, violations=find_violations, about_values=True
    )


def _primary_key(
    model: str, column: str, unique_check: Callable = checks.unique
) -> list[Check]:
    find_violations = partial(unique_check, column=column)
    return [
        Check(model, "unique", column, violations=find_violations),
        *_not_null(model, column),
    ]


def _unique_combination(model: str, *key: str) -> Check:
    find_violations = partial(checks.unique_combination, key=key)
    return Check(model, "unique_combination", WHOLE_ROW, violations=find_violations)


def _foreign_key(model: str, column: str, parent: str, field: str) -> Check:
    find_violations = partial(
        checks.relationships, column=column, field=field, times="rows_cnt"
    )
    return Check(
        model,
        "relationships",
        column,
        None,
        find_violations,
        (parent,),
        "rows_cnt",
        about_values=True,
    )


def _null_proportion(model: str, column: str) -> Check:
    def find_violations(df: DataFrame) -> DataFrame:
        # All null rate checks use the same aggregation, so Spark computes it only once.
        over_threshold = checks.null_proportion(
            df, NULL_RATE_THRESHOLDS, "_batch_month"
        )
        return over_threshold.where(F.col("column_name") == column)

    return Check(model, "null_proportion", column, violations=find_violations)


def _station_ids_repaired(model: str) -> Check:
    return Check(
        model,
        "unrepaired_station_ids",
        WHOLE_ROW,
        None,
        checks.find_unrepaired_station_ids,
    )


def _mutually_exclusive_ranges(model: str, key: str) -> Check:
    find_violations = partial(
        checks.mutually_exclusive_ranges, key=key, lower="valid_from", upper="valid_to"
    )
    return Check(
        model, "mutually_exclusive_ranges", WHOLE_ROW, violations=find_violations
    )


def _totals_match(model: str, fact: str, measure: str | None = None) -> Check:
    find_violations = partial(checks.find_total_mismatch, measure=measure)
    return Check(
        model, "reconciles", WHOLE_ROW, violations=find_violations, needs=(fact,)
    )


STAGING_CHECKS = (
    *_not_null(
        "stg_trips", "ride_id", "rideable_type", "rider_type", "started_at", "ended_at"
    ),
    *_not_null("stg_trips", "start_station_id", where=f"rideable_type = '{CLASSIC}'"),
    _accepted_values("stg_trips", "rideable_type", BIKE_TYPES),
    _accepted_values("stg_trips", "rider_type", RIDER_TYPES),
    *_not_null("stg_stations", "station_id", "gbfs_station_id", "capacity"),
    _non_negative("stg_stations", "capacity"),
    _unique_combination("stg_stations", "station_id", "_snapshot_date"),
)

INTERMEDIATE_CHECKS = (
    *_primary_key("trips_deduplicated", "ride_id", checks.unique_by_hash),
    _station_ids_repaired("trips_deduplicated"),
    *_not_null("trips_enriched", "duration_minutes"),
    _non_negative("trips_enriched", "duration_minutes"),
    *_primary_key("stations_current", "station_id"),
    *_primary_key("stations_from_trips", "station_id"),
)

MART_CHECKS = (
    *_primary_key("fct_trips", "ride_id", checks.unique_by_hash),
    _foreign_key("fct_trips", "start_station_id", "dim_stations", "station_id"),
    _foreign_key("fct_trips", "end_station_id", "dim_stations", "station_id"),
    _foreign_key("fct_trips", "started_date_local", "dim_date", "date_day"),
    *(_null_proportion("fct_trips", column) for column in NULL_RATE_THRESHOLDS),
    _unique_combination("fct_station_daily", "station_id", "date_day"),
    *_not_null("fct_station_daily", "station_id", "date_day"),
    _foreign_key("fct_station_daily", "station_id", "dim_stations", "station_id"),
    _foreign_key("fct_station_daily", "date_day", "dim_date", "date_day"),
    *_primary_key("dim_stations", "station_id"),
    *_not_null("dim_stations", "station_name"),
    *_primary_key("dim_stations_history", "station_version_key"),
    *_not_null("dim_stations_history", "station_id"),
    _unique_combination("dim_stations_history", "station_id", "valid_from"),
    _mutually_exclusive_ranges("dim_stations_history", "station_id"),
    *_primary_key("dim_date", "date_day"),
    _unique_combination("rpt_trips_hourly", *DEMAND_GRAIN),
    _totals_match("rpt_trips_hourly", "fct_trips", "trips_cnt"),
    _unique_combination("rpt_station_daily", "station_id", "date_day"),
    _totals_match("rpt_station_daily", "fct_station_daily"),
)

ALL_CHECKS = STAGING_CHECKS + INTERMEDIATE_CHECKS + MART_CHECKS


def get_model_checks(model: str) -> list[Check]:
    """Return the checks defined for a model."""
    return [check for check in ALL_CHECKS if check.model == model]


def run_checks(selected_checks: Sequence[Check], models: ModelProvider) -> DataFrame:
    """Return one `CHECK_RESULT_SCHEMA` row per check, including checks that pass.

    For each model, all row-level checks share one scan, and the value counts for all
    `about_values` checks share another.
    """
    read_model = cache(models.__getitem__)

    @cache
    def get_value_counts(model: str) -> DataFrame:
        column_names = {
            check.column
            for check in selected_checks
            if check.about_values and check.model == model
        }
        return checkpoint(checks.count_values(read_model(model), sorted(column_names)))

    zero_counts = [
        (check.model, check.name, check.column, 0) for check in selected_checks
    ]
    results = [create_literal_df(models.spark, zero_counts, CHECK_RESULT_SCHEMA)]
    row_rules: dict[str, list[Check]] = {}
    for check in selected_checks:
        if check.offends:
            row_rules.setdefault(check.model, []).append(check)
        else:
            df = (
                get_value_counts(check.model)
                if check.about_values
                else read_model(check.model)
            )
            violations = check.violations(df, *map(read_model, check.needs))
            weight = F.col(check.weight) if check.weight else F.lit(1)
            results.append(violations.select(_build_result_columns(check, weight)))
    results += [
        _count_row_violations(read_model(model), rules)
        for model, rules in row_rules.items()
    ]
    return (
        union_all(results)
        .groupBy(*_CHECK_ID_COLUMNS)
        .agg(F.sum("failures_cnt").alias("failures_cnt"))
    )


def _count_row_violations(df: DataFrame, rules: Sequence[Check]) -> DataFrame:
    """Count violations per row-level rule. Filter pushdown can skip clean Parquet row groups."""
    invalid_df = df.where(reduce(or_, (rule.offends() for rule in rules)))
    result_structs = [
        F.struct(*_build_result_columns(rule, F.count_if(rule.offends())))
        for rule in rules
    ]
    return invalid_df.agg(F.array(result_structs).alias("all")).select(F.inline("all"))


def _build_result_columns(check: Check, failure_count: Column) -> list[Column]:
    id_fields = zip(
        _CHECK_ID_COLUMNS, (check.model, check.name, check.column), strict=True
    )
    return [
        *(F.lit(value).alias(name) for name, value in id_fields),
        failure_count.alias("failures_cnt"),
    ]
