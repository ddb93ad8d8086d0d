"""Tests for the scheduled jobs: which tables they write and how they recover from interruptions."""

import shutil
from datetime import date

import pytest

from tests.support.compare import collect_rows, sql_rows, collect_sorted_values
from tests.support.samples import (
    add_to_export,
    csv_text,
    make_archive_download,
    feed_json,
    make_feed_fetch,
    make_table_df,
    make_landed_file,
    make_listing,
    month,
    make_trip,
    write_export,
    make_zip,
)
from tests.support.stops import fail_before_publishing
from tripmart.models.trips import latest_copies
from tripmart.operators.history import with_text_bounds
from tripmart.plans import jobs, queries
from tripmart.plans.build import BuildFailed, read_check_outcomes
from tripmart.plans.catalog import MODELS, with_downstream
from tripmart.plans.trial import evaluate_model_changes
from tripmart.plans.warehouse import RAW_CONTRACTS, Warehouse
from tripmart.quality.suite import ALL_CHECKS

MATERIALIZED_MODELS = [name for name, model in MODELS.items() if model.contract]
TRIPS = [
    make_trip("old", "2025-12"),
    make_trip("a", "2026-01"),
    make_trip("moves", "2026-01"),
]
LISTINGS = [make_listing("1.01", "2026-03-01"), make_listing("2.02", "2026-03-01")]


def make_trip_archive(download_id, batch, *ride_ids):
    text = csv_text([make_trip(ride_id, batch) for ride_id in ride_ids])
    return make_archive_download(
        download_id,
        f"{batch.replace('-', '')}-trips.zip",
        make_zip({"trips.csv": text}),
    )


@pytest.fixture(scope="module")
def export(tmp_path_factory):
    return write_export(
        tmp_path_factory.mktemp("export"),
        raw_trips=TRIPS,
        raw_stations=LISTINGS,
        trip_archives=[
            make_trip_archive(1, "2026-02", "moves", "old"),
            make_trip_archive(2, "2026-03", "b"),
            make_trip_archive(3, "2026-05", "behind a gap"),
        ],
        trip_csv_files=[
            make_landed_file(
                1, "202512/trips.csv", csv_text([make_trip("reissued", "2025-12")])
            ),
            make_landed_file(
                2, "202601/trips.csv", csv_text([make_trip("bad", start_lat="north")])
            ),
        ],
        station_feeds=[
            make_feed_fetch(
                1, "2026-03-01 09:00", feed_json([make_listing("too late")])
            ),
            make_feed_fetch(
                2, "2026-03-02 06:00", feed_json([make_listing("1.01", capacity=30)])
            ),
            make_feed_fetch(3, "2026-03-03 06:00", feed_json([])),
            make_feed_fetch(4, "2026-03-04 06:00", "<html>"),
        ],
    )


@pytest.fixture(scope="module")
def first_build(spark, export, tmp_path_factory):
    warehouse_dir = tmp_path_factory.mktemp("built")
    return warehouse_dir, jobs.build_warehouse(
        spark, export, str(warehouse_dir), gated=True
    )


@pytest.fixture
def warehouse(spark, first_build, tmp_path):
    return Warehouse(
        spark, str(shutil.copytree(first_build[0], tmp_path / "warehouse"))
    )


def table_versions(warehouse):
    return {name: warehouse.table(name).version for name in MATERIALIZED_MODELS}


def rewritten_tables(warehouse, versions_before):
    return {
        name
        for name, version in table_versions(warehouse).items()
        if version != versions_before[name]
    }


def test_models_are_ordered_after_their_upstream_and_check_dependencies():
    available = set(RAW_CONTRACTS)
    for name, model in MODELS.items():
        check_deps = {
            dep for check in ALL_CHECKS if check.model == name for dep in check.needs
        }
        assert check_deps.union(model.upstream) <= available
        available.add(name)
    with pytest.raises(ValueError, match="fct_rides"):
        with_downstream(["fct_rides"])


def test_clean_data_passes_every_check_and_the_outcomes_are_stored(
    first_build, warehouse
):
    assert {first_build[1].status(name) for name in MODELS} == {"passed"}
    assert (
        collect_sorted_values(read_check_outcomes(warehouse), "failures_cnt")
        == [0] * 49
    )


def test_models_can_be_queried_in_sql(spark, warehouse):
    warehouse.register_views()
    joined = spark.sql(
        "FROM trips_enriched JOIN dim_stations ON station_id = end_station_id"
    )
    assert collect_sorted_values(joined, "capacity") == [20, 20, 20]


@pytest.mark.parametrize(
    "stop_at", [None, "raw_trips", *jobs.TRIP_TABLES, "dim_stations"]
)
def test_monthly_run_resumes_and_loads_up_to_first_missing_month(
    spark, export, warehouse, stop_at
):
    december_files = (
        warehouse.table("fct_trips").read_partitions([month("2025-12")]).inputFiles()
    )
    if stop_at:
        with fail_before_publishing(stop_at):
            jobs.run_monthly_trips(spark, export, warehouse.folder)
    jobs.run_monthly_trips(spark, export, warehouse.folder)

    assert collect_sorted_values(warehouse["fct_trips"], "ride_id", "_batch_month") == [
        ("a", month("2026-01")),
        ("b", month("2026-03")),
        ("moves", month("2026-02")),
        ("old", month("2025-12")),
        ("old", month("2026-02")),
    ]
    assert set(december_files) <= set(warehouse["fct_trips"].inputFiles())
    assert sum(collect_sorted_values(warehouse["rpt_trips_hourly"], "trips_cnt")) == 5
    failures = read_check_outcomes(warehouse).where("failures_cnt > 0")
    assert collect_sorted_values(failures, "check_name") == ["unique", "unique"]

    versions_after = table_versions(warehouse)
    assert jobs.run_monthly_trips(spark, export, warehouse.folder).loaded == {}
    assert rewritten_tables(warehouse, versions_after) == set()


def test_monthly_run_stops_at_rejected_month_and_extends_dim_date(
    spark, warehouse, tmp_path
):
    archives = [
        make_trip_archive(1, "2026-02", "b"),
        make_archive_download(2, "202603-trips.zip", b"cut off"),
        make_trip_archive(3, "2026-04", "c"),
    ]
    landing_dir = write_export(tmp_path / "landing", trip_archives=archives)
    report = jobs.run_monthly_trips(
        spark, landing_dir, warehouse.folder, today=date(2028, 2, 29)
    )
    assert (report.loaded, list(report.rejected)) == (
        {month("2026-02"): 1},
        [month("2026-03")],
    )
    assert collect_sorted_values(warehouse["dim_date"], "date_day")[-1] == date(
        2029, 2, 27
    )


def test_warehouse_can_be_bootstrapped_from_archives_only(spark, export, tmp_path):
    assert jobs.run_monthly_trips(spark, export, str(tmp_path)).loaded == {}
    jobs.run_monthly_trips(
        spark, export, str(tmp_path), date(2026, 6, 1), month("2026-02")
    )
    report = Warehouse(spark, str(tmp_path))["rpt_station_daily"]
    assert collect_sorted_values(report, "net_flow") == [-2, -1, 1, 2]


@pytest.mark.parametrize("stop_at", [None, "snp_stations", "dim_stations_history"])
def test_daily_run_updates_history_without_reading_trips(
    spark, export, warehouse, tmp_path, stop_at
):
    # The trip files are deliberately corrupted, so that reading any of them would fail the job.
    for name in jobs.TRIP_TABLES:
        for file in (tmp_path / "warehouse" / name).rglob("*.parquet"):
            file.write_text("unreadable")
    versions_before = table_versions(warehouse)
    if stop_at:
        with fail_before_publishing(stop_at):
            jobs.run_daily_stations(spark, export, warehouse.folder)
        assert warehouse["dim_stations_history"].count() == 2
    jobs.run_daily_stations(spark, export, warehouse.folder)

    history = with_text_bounds(warehouse["dim_stations_history"])
    assert collect_sorted_values(
        history, "station_id", "capacity", "valid_from", "valid_to"
    ) == [
        ("1.01", 20, "1900-01-01 00:00:00", "2026-03-02 00:00:00"),
        ("1.01", 30, "2026-03-02 00:00:00", "9999-12-31 00:00:00"),
        ("2.02", 20, "1900-01-01 00:00:00", "2026-03-02 00:00:00"),
    ]
    station_tables = {
        "snp_stations",
        "dim_stations",
        "dim_stations_history",
        "rpt_station_daily",
    }
    assert rewritten_tables(warehouse, versions_before) == station_tables
    assert collect_sorted_values(warehouse.rejected_feeds().read(), "fetch_id") == [4]

    versions_after = table_versions(warehouse)
    jobs.run_daily_stations(spark, export, warehouse.folder)
    assert rewritten_tables(warehouse, versions_after) == set()


def test_rebuild_preserves_history_when_source_snapshots_are_missing(
    spark, warehouse, tmp_path
):
    later_listings = [make_listing("1.01", "2026-03-05")]
    export = write_export(
        tmp_path / "later", raw_trips=TRIPS, raw_stations=later_listings
    )
    with fail_before_publishing("rpt_station_daily"):
        jobs.build_warehouse(spark, export, warehouse.folder)
    jobs.build_warehouse(spark, export, warehouse.folder)
    assert collect_sorted_values(
        with_text_bounds(warehouse["snp_stations"]), "valid_from", "valid_to"
    ) == [
        ("2026-03-01 00:00:00", "2026-03-05 00:00:00"),
        ("2026-03-01 00:00:00", "9999-12-31 00:00:00"),
    ]


def test_full_refresh_extends_migrated_history(spark, warehouse, tmp_path):
    migrated = Warehouse(spark, str(tmp_path / "moved"))
    migrated.table("snp_stations").overwrite(warehouse["snp_stations"])
    snapshots = [
        make_listing("too old", "2026-02-01"),
        make_listing("1.01", "2026-03-05"),
    ]
    migrated.raw_table("raw_stations").overwrite(
        make_table_df(spark, "raw_stations", snapshots)
    )
    migrated.refresh("snp_stations", full_refresh=True)
    assert collect_sorted_values(
        with_text_bounds(migrated["snp_stations"]), "valid_from", "valid_to"
    ) == [
        ("2026-03-01 00:00:00", "2026-03-05 00:00:00"),
        ("2026-03-01 00:00:00", "9999-12-31 00:00:00"),
    ]


def test_reload_overwrites_valid_months_and_leaves_rejected_ones_unchanged(
    spark, export, warehouse
):
    for _ in range(2):
        report = jobs.reload_months(spark, export, warehouse.folder)
        assert (report.loaded, list(report.rejected)) == (
            {month("2025-12"): 1},
            [month("2026-01")],
        )
        assert collect_sorted_values(warehouse["fct_trips"], "ride_id") == [
            "a",
            "moves",
            "reissued",
        ]
    assert warehouse.has_unbuilt_load("raw_trips")


def test_next_monthly_run_completes_interrupted_reload(
    spark, export, warehouse, empty_dir
):
    with fail_before_publishing("fct_trips"):
        jobs.reload_months(spark, export, warehouse.folder)
    jobs.run_monthly_trips(spark, empty_dir, warehouse.folder)
    assert collect_sorted_values(warehouse["fct_trips"], "ride_id") == [
        "a",
        "moves",
        "reissued",
    ]


def test_deploy_rebuilds_only_affected_models_and_can_be_retried_until_complete(
    spark, warehouse
):
    versions_before = table_versions(warehouse)
    deploy_args = (spark, warehouse.folder, "v2", ["trips_enriched"], True)
    with fail_before_publishing("rpt_trips_hourly"):
        jobs.deploy(*deploy_args)
    assert len(warehouse.journal("deployments")) == 0
    assert jobs.deploy(*deploy_args).status("rpt_trips_hourly") == "passed"
    facts_and_reports = {
        "fct_trips",
        "fct_station_daily",
        "rpt_trips_hourly",
        "rpt_station_daily",
    }
    assert rewritten_tables(warehouse, versions_before) == facts_and_reports
    assert jobs.deploy(*deploy_args).outcomes == {}


def test_rollback_triggers_rebuild(spark, warehouse):
    for release in ("v1", "v2", "v1"):
        assert jobs.deploy(
            spark, warehouse.folder, release, ["rpt_trips_hourly"]
        ).outcomes


def test_refetch_ingests_late_arriving_area_feed(spark, warehouse, tmp_path):
    north_fetch = make_feed_fetch(
        1, "2026-03-02 06:00", feed_json([make_listing("1.01")])
    )
    south_fetch = make_feed_fetch(
        2, "2026-03-02 09:00", feed_json([make_listing("2.02")]), "south"
    )
    landing_dir = write_export(tmp_path / "landing", station_feeds=[north_fetch])
    jobs.run_daily_stations(spark, landing_dir, warehouse.folder)
    assert collect_sorted_values(warehouse["dim_stations_history"], "is_current") == [
        False,
        True,
    ]
    add_to_export(landing_dir, "station_feeds", [south_fetch])
    with fail_before_publishing("snp_stations"):
        jobs.run_daily_stations(spark, landing_dir, warehouse.folder, refetch=True)
    jobs.run_daily_stations(spark, landing_dir, warehouse.folder)
    assert collect_sorted_values(warehouse["dim_stations_history"], "is_current") == [
        True,
        True,
    ]


def test_gated_runs_stop_at_failing_checks_and_can_be_resumed(
    spark, warehouse, tmp_path
):
    invalid_csv = csv_text([make_trip("stray", "2026-02", member_casual="unheard of")])
    landing_dir = write_export(
        tmp_path / "landing",
        trip_archives=[
            make_archive_download(1, "202602-a.zip", make_zip({"a.csv": invalid_csv}))
        ],
        station_feeds=[
            make_feed_fetch(
                1, "2026-03-02 06:00", feed_json([make_listing(capacity=-1)])
            )
        ],
    )
    versions_before = table_versions(warehouse)
    for run_job, model in (
        (jobs.run_monthly_trips, "trips"),
        (jobs.run_daily_stations, "stations"),
    ):
        with pytest.raises(BuildFailed, match=f"stg_{model}"):
            run_job(spark, landing_dir, warehouse.folder, gated=True)
    assert rewritten_tables(warehouse, versions_before) == set()
    jobs.run_monthly_trips(spark, landing_dir, warehouse.folder)
    assert "stray" in collect_sorted_values(warehouse["fct_trips"], "ride_id")


def test_gated_build_writes_nothing_downstream_of_failing_model(spark, tmp_path):
    negative_duration_trip = make_trip(
        "backwards", at="2026-01-10 12:00", until="2026-01-10 10:00"
    )
    export = write_export(
        tmp_path / "export", raw_trips=[negative_duration_trip], raw_stations=LISTINGS
    )
    with pytest.raises(BuildFailed, match="trips_enriched") as exc_info:
        jobs.build_warehouse(spark, export, str(tmp_path / "gated"), gated=True)
    skipped = {
        name for name in MODELS if exc_info.value.report.status(name) == "skipped"
    }
    assert skipped == {
        "fct_trips",
        "fct_station_daily",
        "rpt_trips_hourly",
        "rpt_station_daily",
    }
    assert {
        name for name in MATERIALIZED_MODELS if not (tmp_path / "gated" / name).exists()
    } == skipped


def test_check_is_omitted_when_its_dependency_was_skipped(spark, tmp_path):
    export = write_export(
        tmp_path / "export", raw_trips=TRIPS, raw_stations=[make_listing(capacity=-1)]
    )
    with pytest.raises(BuildFailed) as exc_info:
        jobs.build_warehouse(spark, export, str(tmp_path / "gated"), gated=True)
    report = exc_info.value.report
    outcomes = report.outcomes["fct_trips"]
    checked_foreign_keys = [
        row.column_name for row in outcomes if row.check_name == "relationships"
    ]
    assert (report.status("dim_stations"), report.status("fct_trips")) == (
        "skipped",
        "passed",
    )
    assert checked_foreign_keys == ["started_date_local"]


def test_quarantine_lets_gated_build_pass_staging_checks(spark, awkward_dir):
    result = collect_rows(queries.build_gated_by_checks(spark, awkward_dir))
    failed_check_counts = {
        (row["run_name"], row["model_name"]): row["failed_checks_cnt"]
        for row in result
        if row["status"] != "skipped"
    }
    outcomes = sql_rows("checks_staging", awkward_dir)
    failing_models = [row["model_name"] for row in outcomes if row["failures_cnt"]]
    passing_models = set(MODELS) - set(with_downstream(["trips_enriched"]))
    assert len(result) == 28
    assert failed_check_counts == {
        ("as_delivered", "stg_trips"): failing_models.count("stg_trips"),
        ("as_delivered", "stg_stations"): failing_models.count("stg_stations"),
        ("as_delivered", "dim_date"): 0,
        **{("quarantined", name): 0 for name in passing_models},
        # Staging checks do not catch negative trip durations or missing station names.
        ("quarantined", "trips_enriched"): 1,
        ("quarantined", "dim_stations"): 1,
    }


def test_rerun_reopens_station_versions_for_late_arriving_area(spark, tmp_path):
    fetches = [
        make_feed_fetch(1, "2026-03-02 05:00", "<html>"),
        make_feed_fetch(2, "2026-03-02 06:00", feed_json([make_listing("1.01")])),
        make_feed_fetch(
            3, "2026-03-02 09:00", feed_json([make_listing("2.02")]), "south"
        ),
    ]
    export = write_export(tmp_path, raw_stations=LISTINGS, station_feeds=fetches)
    corrected = queries.station_day_rerun(spark, export)
    assert collect_sorted_values(corrected, "side", "station_id", "valid_to") == [
        ("after", "2.02", "9999-12-31 00:00:00"),
        ("before", "2.02", "2026-03-02 00:00:00"),
    ]


def test_skipped_models_keep_their_rows_and_catch_up_once_data_is_fixed(
    spark, tmp_path
):
    negative_duration_trip = make_trip(
        "backwards", at="2026-02-10 12:00", until="2026-02-10 10:00"
    )
    trips_csv = csv_text([make_trip("new", "2026-02"), negative_duration_trip])
    stations_json = feed_json(
        [*LISTINGS, make_listing("3.03"), make_listing("4.04", capacity=-1)]
    )
    export = write_export(
        tmp_path,
        raw_trips=[*TRIPS, make_trip("unclean", member_casual=None)],
        raw_stations=LISTINGS,
        trip_archives=[
            make_archive_download(1, "202602-a.zip", make_zip({"a.csv": trips_csv}))
        ],
        station_feeds=[make_feed_fetch(1, "2026-03-02 06:00", stations_json)],
    )
    runs = {
        row[:2]: row[2:]
        for row in queries.scheduled_runs_gated(spark, export).collect()
    }
    assert len(runs) == 2 * 6 + 2 * 14
    assert runs[1, "stg_stations"] == runs[3, "trips_enriched"] == ("failed", 1, None)
    assert [runs[n, "snp_stations"] for n in (1, 2)] == [
        ("skipped", None, 2),
        ("passed", 0, 3),
    ]
    assert [runs[n, "trips_deduplicated"][2] for n in (3, 4)] == [5, 4]
    assert [runs[n, "fct_trips"] for n in (3, 4)] == [
        ("skipped", None, 3),
        ("passed", 0, 4),
    ]


def test_trial_build_counts_differences_and_cleans_up_its_files(spark, tmp_path):
    rides = [make_trip("short", start="7.7"), make_trip("long", start="7.70")]
    export = write_export(tmp_path / "export", raw_trips=rides, raw_stations=LISTINGS)
    jobs.build_warehouse(spark, export, production_dir := str(tmp_path / "production"))
    files_before = set(tmp_path.rglob("*"))
    changes = {"trips_deduplicated": latest_copies}
    diff_counts = {
        row[0]: row[1:]
        for row in evaluate_model_changes(
            spark, changes, production_dir, export
        ).collect()
    }
    assert len(diff_counts) == 9 and set(tmp_path.rglob("*")) == files_before
    assert diff_counts["trips_deduplicated"] == (0, 0, 1, 1, 1, 1)
    assert diff_counts["fct_station_daily"] == (1, 0, 1, 1, 0, 0)
    assert diff_counts["rpt_trips_hourly"] == (0, 0, 0, 1, 0, 0)
    with pytest.raises(ValueError, match="outside the production folder"):
        evaluate_model_changes(
            spark, changes, production_dir, f"{production_dir}/trials"
        )


def test_gated_runs_and_trial_builds_handle_empty_tables(spark, empty_dir):
    assert queries.scheduled_runs_gated(spark, empty_dir).isEmpty()
    diff_counts = queries.trial_build_diff(spark, empty_dir).drop("model_name")
    assert collect_sorted_values(diff_counts, *diff_counts.columns) == [(0,) * 6] * 9
