"""Build model changes in isolation from production to assess their impact before deployment."""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.models.reports import DEMAND_GRAIN
from tripmart.operators.literals import create_literal_df
from tripmart.operators.sieve import BloomFilter
from tripmart.plans.build import BuildReport, build_models
from tripmart.plans.catalog import MODELS, with_downstream
from tripmart.plans.warehouse import Warehouse
from tripmart.quality.suite import ALL_CHECKS, run_checks
from tripmart.schemas import LONG, STRING, columns
from tripmart.session import run_concurrently
from tripmart.storage.files import Folder

# Maps each changed model to its new definition, which takes the same inputs as the original.
ModelOverrides = Mapping[str, Callable[..., DataFrame]]

_IMPACT_METRICS = (
    "added",
    "removed",
    "changed",
    "unchanged",
    "failed_checks",
    "newly_failed_checks",
)
_IMPACT_SCHEMA = columns(
    model_name=STRING, **{f"{metric}_cnt": LONG for metric in _IMPACT_METRICS}
)

# Key columns used to match rows. Staging models have no key and are matched on all columns.
_MODEL_KEYS = {
    **dict.fromkeys(
        ("trips_deduplicated", "trips_enriched", "fct_trips"), ("ride_id",)
    ),
    **dict.fromkeys(
        ("stations_current", "stations_from_trips", "dim_stations"), ("station_id",)
    ),
    **dict.fromkeys(
        ("snp_stations", "dim_stations_history"), ("station_id", "valid_from")
    ),
    **dict.fromkeys(
        ("fct_station_daily", "rpt_station_daily"), ("station_id", "date_day")
    ),
    "rpt_trips_hourly": DEMAND_GRAIN,
    "dim_date": ("date_day",),
}


def evaluate_model_changes(
    spark: SparkSession,
    changes: ModelOverrides,
    production_folder: str,
    trial_folder: str,
) -> DataFrame:
    """Build and check the changed and downstream models, and diff them against production.

    Return one row per model with counts of added, removed, changed and unchanged rows, failed
    checks, and failed checks that pass in production. Production is never modified. Trial tables
    are written to a new subfolder of `trial_folder`, and only that subfolder is deleted afterwards.
    """
    production = Warehouse(spark, production_folder)
    trial_root = Folder(spark, trial_folder)
    if trial_root.lies_in(Folder(spark, production_folder)):
        raise ValueError("A trial must be built outside the production folder")
    with trial_root.temporary_child("trial") as temp_folder:
        trial = _TrialWarehouse(production, temp_folder, changes)
        report = build_models(trial, trial.names)
        tasks = (
            lambda name=name: _diff_model(name, trial, production)
            for name in trial.names
        )
        diff_counts = run_concurrently(spark, *tasks)
    new_failure_counts = _count_newly_failed_checks(report, production)
    rows = [
        (name, *counts, report.failed_checks(name), new_failure_counts[name])
        for name, counts in zip(trial.names, diff_counts, strict=True)
    ]
    return create_literal_df(spark, rows, _IMPACT_SCHEMA)


class _TrialWarehouse(Warehouse):
    """Fully rebuilds changed and downstream models, and reads all others from production."""

    def __init__(self, production: Warehouse, folder: str, changes: ModelOverrides):
        super().__init__(production.spark, folder)
        self._production = production
        self._changes = changes
        self.names = with_downstream(changes)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.names:
            return self._production[name]
        return self.table(name).read() if MODELS[name].contract else self._derive(name)

    def refresh(self, name: str, full_refresh: bool = False) -> None:
        if MODELS[name].contract:
            self.table(name).overwrite(self._derive(name))

    def _derive(self, name: str) -> DataFrame:
        model_fn = self._changes.get(name, MODELS[name].define)
        return model_fn(*(self[source] for source in MODELS[name].inputs))


def _diff_model(name: str, trial: Warehouse, production: Warehouse) -> tuple[int, ...]:
    old_df = production[name]
    return count_differences(trial[name], old_df, _MODEL_KEYS.get(name, old_df.columns))


def count_differences(
    new_df: DataFrame, old_df: DataFrame, key: Sequence[str]
) -> tuple[int, ...]:
    """Count added, removed, changed and unchanged rows by `key`, which may be non-unique or null.

    Only a hash of each row is shuffled. Rows whose hash count differs between the two sides are
    then compared by value. The remaining rows are verified with a checksum over a second hash. A
    mismatch indicates a hash collision, in which case all rows are compared by value.
    """
    names = old_df.columns
    combined_df = new_df.select(*names, F.lit(True).alias("_is_new"))
    combined_df = combined_df.union(old_df.withColumn("_is_new", F.lit(False)))
    sign = F.when(F.col("_is_new"), 1).otherwise(-1)
    row_hash = _row_hash(names, 0)
    hash_deltas_df = combined_df.groupBy(row_hash.alias("hash")).agg(
        F.sum(sign).alias("balance")
    )
    candidate_df, matched_df = BloomFilter(
        hash_deltas_df.where(F.col("balance") != 0)
    ).split(combined_df, row_hash)
    checksum = F.sum(_row_hash(names, 1).cast("decimal(20, 0)") * sign)
    matched_count, has_collision = matched_df.agg(
        F.count_if("_is_new"), checksum != 0
    ).first()
    if has_collision:
        candidate_df, matched_count = combined_df, 0
    *diff_counts, unchanged_count = _count_differences_by_value(
        candidate_df, names, key
    )
    return (*diff_counts, unchanged_count + matched_count)


def _row_hash(names: Sequence[str], seed: int) -> Column:
    # xxhash64 ignores nulls, so also hash a null indicator for each column.
    return F.xxhash64(F.lit(seed), *names, *map(F.isnull, names))


def _count_differences_by_value(
    combined_df: DataFrame, names: list[str], key: Sequence[str]
) -> tuple[int, ...]:
    new_count = F.count_if("_is_new")
    old_count = F.count_if(~F.col("_is_new"))
    row_counts_df = combined_df.groupBy(names).agg(
        new_count.alias("_new"), old_count.alias("_old")
    )
    key_counts_df = row_counts_df.groupBy(*key).agg(
        F.sum("_new").alias("new"),
        F.sum("_old").alias("old"),
        F.sum(F.least("_new", "_old")).alias("equal"),
    )
    matched = F.least("new", "old")
    counts = (
        F.col("new") - matched,
        F.col("old") - matched,
        matched - F.col("equal"),
        "equal",
    )
    return tuple(
        key_counts_df.agg(*(F.zeroifnull(F.sum(count)) for count in counts)).first()
    )


def _count_newly_failed_checks(report: BuildReport, production: Warehouse) -> Counter:
    failed_keys = {
        row[:-1]
        for rows in report.outcomes.values()
        for row in rows
        if row.failures_cnt
    }
    failed_checks = [
        check
        for check in ALL_CHECKS
        if (check.model, check.name, check.column) in failed_keys
    ]
    production_results = run_checks(failed_checks, production).collect()
    return Counter(row.model_name for row in production_results if not row.failures_cnt)
