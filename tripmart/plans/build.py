"""Orchestration of model builds and their data quality checks."""

import logging
import uuid
from collections.abc import Collection
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tripmart.operators.literals import create_literal_df
from tripmart.plans.catalog import MODELS
from tripmart.plans.warehouse import Warehouse
from tripmart.quality.suite import CHECK_RESULT_SCHEMA, get_model_checks, run_checks

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class BuildReport:
    """Check outcomes for each selected model, or None if the model was skipped."""

    outcomes: dict[str, list[Row] | None]

    def failed_checks(self, name: str) -> int | None:
        """Return the model's number of failed checks, or None if it was skipped."""
        return _count_failed_checks(self.outcomes[name])

    def status(self, name: str) -> str:
        """Return the model's status: `passed`, `failed` or `skipped`."""
        return {None: "skipped", 0: "passed"}.get(self.failed_checks(name), "failed")

    @property
    def failed_models(self) -> list[str]:
        """The names of models with at least one failed check."""
        return [name for name in self.outcomes if self.status(name) == "failed"]

    def log(self) -> None:
        """Log whether each model was built or skipped, and warn about every failed check."""
        for name, outcomes in self.outcomes.items():
            logger.info("%s %s", "Skipped" if outcomes is None else "Built", name)
            for _, check, column, failure_count in sorted(outcomes or []):
                if failure_count:
                    logger.warning(
                        "%s: %s(%s) has %d failures", name, check, column, failure_count
                    )


class BuildFailed(RuntimeError):
    """Raised when a model fails its checks in a gated build."""

    def __init__(self, report: BuildReport):
        super().__init__(f"Checks failed on {', '.join(report.failed_models)}")
        self.report = report


def build_models(
    warehouse: Warehouse,
    model_names: Collection[str],
    full_refresh: bool = False,
    gated: bool = False,
    already_built: Collection[str] = (),
) -> BuildReport:
    """Refresh and check the selected models and persist the outcomes. Other tables are only read.

    Each model starts as soon as its inputs are ready, so small jobs do not leave the cluster idle.
    In a `gated` build it also waits for upstream checks and is skipped unless they all pass; any
    failed check raises `BuildFailed` at the end. Models in `already_built` are only checked.
    """
    build_futures: dict[str, Future[bool]] = {}
    check_futures: dict[str, Future[list[Row] | None]] = {}

    def is_built(name: str) -> bool:
        return name not in model_names or build_futures[name].result()

    def passed_checks(name: str) -> bool:
        return (
            name not in model_names
            or _count_failed_checks(check_futures[name].result()) == 0
        )

    def build_model(name: str) -> bool:
        if not all(map(passed_checks if gated else is_built, MODELS[name].upstream)):
            return False
        if name not in already_built:
            warehouse.refresh(name, full_refresh)
        return True

    def check_model(name: str) -> list[Row] | None:
        if not is_built(name):
            return None
        runnable_checks = [
            check for check in get_model_checks(name) if all(map(is_built, check.needs))
        ]
        return (
            run_checks(runnable_checks, warehouse).collect() if runnable_checks else []
        )

    inherit_job_group = inheritable_thread_target(warehouse.spark)
    with ThreadPoolExecutor(2 * len(MODELS)) as pool:
        for name in MODELS:
            if name in model_names:
                build_futures[name] = pool.submit(inherit_job_group(build_model), name)
                check_futures[name] = pool.submit(inherit_job_group(check_model), name)
    report = BuildReport(
        {name: future.result() for name, future in check_futures.items()}
    )
    _store_outcomes(warehouse, report)
    report.log()
    if gated and report.failed_models:
        raise BuildFailed(report)
    return report


def read_check_outcomes(warehouse: Warehouse) -> DataFrame:
    """Read the full history of check outcomes, each with its `run_id` and `checked_at`."""
    return warehouse.spark.read.parquet(_outcomes_path(warehouse))


def _store_outcomes(warehouse: Warehouse, report: BuildReport) -> None:
    rows = [row for outcomes in report.outcomes.values() for row in outcomes or []]
    audit_cols = {
        "run_id": F.lit(uuid.uuid4().hex),
        "checked_at": F.current_timestamp(),
    }
    outcomes_df = create_literal_df(
        warehouse.spark, rows, CHECK_RESULT_SCHEMA
    ).withColumns(audit_cols)
    outcomes_df.repartition("run_id").write.mode("append").parquet(
        _outcomes_path(warehouse)
    )


def _outcomes_path(warehouse: Warehouse) -> str:
    return f"{warehouse.folder}/check_outcomes"


def _count_failed_checks(outcomes: list[Row] | None) -> int | None:
    return None if outcomes is None else sum(row.failures_cnt > 0 for row in outcomes)
