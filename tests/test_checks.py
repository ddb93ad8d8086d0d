"""Verify that every type of data quality check can fail, using deliberately invalid test data."""

from collections import UserDict
from datetime import timedelta

from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, collect_rows, collect_sorted_values
from tests.support.samples import (
    exported_rows,
    make_table_df,
    make_listing,
    make_trip,
    make_df,
    to_utc_datetime,
    write_export,
)
from tripmart.operators.combine import union_all
from tripmart.operators.materialize import checkpoint
from tripmart.plans.catalog import MODELS
from tripmart.plans.live import LiveModels
from tripmart.quality import checks, suite
from tripmart.quality.freshness import check_source_freshness
from tripmart.quality.quarantine import quarantine_invalid_rows
from tripmart.sources.exports import read_export


def test_value_checks_allow_nulls_and_boundary_values(spark):
    rows = [("a", 0), ("a", -1), ("A", None), ("", 5), (None, 5), (None, 5), (None, 6)]
    df = make_df(spark, "key string, size long", rows)
    parent_df = make_df(spark, "id string", [("A",), (None,)])
    assert collect_sorted_values(
        checks.not_null(df, "key", where="size = 5"), "size"
    ) == [5, 5]
    assert collect_sorted_values(checks.accepted_range(df, "size", 0), "size") == [-1]
    assert collect_sorted_values(checks.accepted_values(df, "key", ["a"]), "key") == [
        "",
        "A",
    ]
    assert collect_sorted_values(checks.unique(df, "key"), "key", "rows_cnt") == [
        ("a", 2)
    ]
    assert collect_sorted_values(
        checks.unique_combination(df, df.columns), "key", "size"
    ) == [(None, 5)]
    orphans_df = checks.relationships(df, parent_df, "key", "id")
    assert collect_sorted_values(orphans_df, "key", "rows_cnt") == [("", 1), ("a", 2)]


def test_mutually_exclusive_ranges_allows_adjacent_ranges_and_gaps(spark):
    valid_rows = [("ok", 1, 2), ("ok", 2, 3), ("ok", 7, 9)]
    invalid_rows = [
        ("a", 1, 5),
        ("a", 4, 4),
        ("b", 3, 2),
        (None, 1, 9),
        (None, 1, 9),
        (None, 1, 9),
    ]
    df = make_df(spark, "key string, low long, high long", valid_rows + invalid_rows)
    failures_df = checks.mutually_exclusive_ranges(df, "key", "low", "high")
    assert collect_sorted_values(failures_df, "key", "next_low", "problem") == [
        (None, 1, "overlap"),
        (None, 1, "overlap"),
        ("a", None, "empty"),
        ("a", 4, "overlap"),
        ("b", None, "inverted"),
    ]


def test_null_proportion_flags_failing_batch_when_overall_rate_passes(spark):
    null_counts = {"at the limit": 1, "bad": 2, "good": 0}
    rows = [
        (batch, None if i < null_counts[batch] else 1)
        for batch in null_counts
        for i in range(10)
    ]
    df = make_df(spark, "batch string, value long", rows)
    thresholds = {"value": 0.1}
    assert checks.null_proportion(df, thresholds).count() == 0
    by_batch_df = checks.null_proportion(df, thresholds, "batch", overall=True)
    assert collect_sorted_values(by_batch_df, "group_value", "null_proportion") == [
        ("bad", 0.2)
    ]


def test_empty_report_fails_reconciliation(spark):
    report_df = make_df(spark, "trips long", [(2,), (1,)])
    fact_df = spark.range(3)
    assert checks.find_total_mismatch(report_df, fact_df, "trips").count() == 0
    assert checks.find_total_mismatch(
        report_df.limit(0), fact_df, "trips"
    ).collect() == [(0, 3, False)]


def test_source_freshness_degrades_only_after_threshold_is_exceeded(spark):
    raw_df = make_table_df(
        spark, "raw_trips", [make_trip(_loaded_at=to_utc_datetime("2026-01-01"))]
    )
    check_times = [
        to_utc_datetime(f"2026-01-0{day} 00:00:0{second}")
        for day in (2, 3)
        for second in (0, 1)
    ]
    freshness_df = check_source_freshness(
        raw_df, "trips", timedelta(days=1), timedelta(days=2), check_times
    )
    assert [row["status"] for row in collect_rows(freshness_df)] == [
        "pass",
        "warn",
        "warn",
        "error",
    ]


def test_quarantine_splits_input_without_data_loss(spark, awkward_dir, tmp_path):
    for name in ("raw_trips", "raw_stations"):
        quarantined_df = quarantine_invalid_rows(
            read_export(spark, awkward_dir, name), name, str(tmp_path)
        )
        combined_df = read_export(spark, str(tmp_path), name).unionByName(
            quarantined_df.drop("reasons")
        )
        assert_same_rows(collect_rows(combined_df), exported_rows(awkward_dir, name))


def with_invalid_rows(df, include_out_of_domain):
    """Duplicate every row, then add an all-null row and, optionally, two out-of-domain rows."""

    def make_single_row_df(**values_by_type):
        columns = (
            F.lit(values_by_type.get(dtype)).cast(dtype).alias(name)
            for name, dtype in df.dtypes
        )
        return df.sparkSession.range(1).select(*columns)

    out_of_domain_dfs = [
        make_single_row_df(string=text, bigint=-1, double=-1, date="1999-01-01")
        for text in ("9.9", "9.90")
    ]
    return union_all(
        [
            df,
            df,
            make_single_row_df(),
            *(out_of_domain_dfs if include_out_of_domain else []),
        ]
    )


def test_every_declared_check_can_fail(spark, tmp_path):
    trips = [make_trip("a"), make_trip("b", start=None)]
    valid_models = LiveModels(
        spark, write_export(tmp_path, raw_trips=trips, raw_stations=[make_listing()])
    )
    # Skip out-of-domain rows for these models, or both sides of cross-model checks would match.
    comparison_models = ("dim_stations", "dim_date", "rpt_station_daily")
    models = UserDict(
        {
            name: with_invalid_rows(
                checkpoint(valid_models[name]), name not in comparison_models
            )
            for name in MODELS
        }
    )
    models.spark = spark
    results = collect_rows(suite.run_checks(suite.ALL_CHECKS, models))
    assert len(results) == 49
    assert [result for result in results if not result["failures_cnt"]] == []
