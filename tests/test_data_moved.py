"""I/O budget tests for the bytes that jobs shuffle, spill and write per ride."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support.compare import collect_sorted_values
from tests.support.metrics import track_row_metrics
from tests.support.samples import (
    feed_json,
    make_feed_fetch,
    make_listing,
    make_df,
    write_export,
)
from tripmart import schemas
from tripmart.models.dates import dim_date
from tripmart.models.reports import fct_station_daily
from tripmart.models.stations import snp_stations
from tripmart.models.trips import latest_copies
from tripmart.plans import jobs, queries
from tripmart.plans.trial import evaluate_model_changes
from tripmart.plans.warehouse import Warehouse
from tripmart.quality import checks
from tripmart.quality.queries import incremental_drift
from tripmart.quality.suite import get_model_checks, run_checks
from tripmart.sources.exports import get_export_path

RIDES = 60_000


@pytest.fixture(scope="module")
def export(spark, tmp_path_factory):
    """Export one month of synthetic rides, including 100 duplicates, and two same-day feeds."""
    feeds = [
        make_feed_fetch(1, "2026-03-02 06:00", feed_json([make_listing("1.01")])),
        make_feed_fetch(
            2, "2026-03-02 07:00", feed_json([make_listing("2.01")]), area="south"
        ),
    ]
    listings = [make_listing("1.01"), make_listing("2.01")]
    export_dir = tmp_path_factory.mktemp("rides")
    export_dir = write_export(export_dir, raw_stations=listings, station_feeds=feeds)
    synthetic_df = spark.range(RIDES + 100, numPartitions=2).selectExpr(
        f"hex(xxhash64(id % {RIDES})) AS ride_id",
        "pmod(hash(id, 1), 50) AS origin",
        "pmod(hash(id, 2), 50) AS goal",
        "timestampadd(SECOND, pmod(hash(id, 3), 2000000), TIMESTAMP_NTZ '2026-01-01') AS begin",
        "pmod(hash(id, 4), 3000) AS seconds",
    )
    synthetic_df.selectExpr(
        "ride_id",
        "'classic_bike' AS rideable_type",
        "begin AS started_at",
        "timestampadd(SECOND, seconds, begin) AS ended_at",
        "md5(string(origin)) AS start_station_name",
        "origin || '.01' AS start_station_id",
        "md5(string(goal)) AS end_station_name",
        "goal || '.01' AS end_station_id",
        "40 + origin / 97 AS start_lat",
        "-74 + origin / 89 AS start_lng",
        "40 + goal / 97 AS end_lat",
        "-74 + goal / 89 AS end_lng",
        "'member' AS member_casual",
        "'trips_1.csv' AS _source_file",
        "DATE '2026-01-01' AS _batch_month",
        "TIMESTAMP '2026-06-01' AS _loaded_at",
    ).write.mode("append").parquet(get_export_path(export_dir, "raw_trips"))
    return export_dir


@pytest.fixture(scope="module")
def first_build(spark, export, tmp_path_factory):
    """Build a warehouse from the export and return it with the build's I/O metrics."""
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    with track_row_metrics(spark) as metrics:
        jobs.build_warehouse(spark, export, warehouse_dir)
    return Warehouse(spark, warehouse_dir), metrics


@pytest.fixture
def warehouse(first_build):
    return first_build[0]


def test_model_change_evaluation_stays_within_io_budget(spark, warehouse, tmp_path):
    changes = {"trips_deduplicated": latest_copies}
    with track_row_metrics(spark) as metrics:
        impact_df = evaluate_model_changes(
            spark, changes, warehouse.folder, str(tmp_path)
        )
    assert impact_df.where("model_name = 'fct_trips'").first()[1:5] == (0, 0, 0, RIDES)
    assert metrics["moved_bytes"] / RIDES < 400


def test_reload_does_not_shuffle_full_rows(spark, export):
    with track_row_metrics(spark) as metrics:
        fact_df = queries.reload_months_full_refresh(spark, export)
    assert fact_df.count() == RIDES
    assert metrics["shuffled_bytes"] / RIDES < 180


@pytest.mark.parametrize("model", jobs.TRIP_TABLES)
def test_unique_check_does_not_shuffle_ride_ids(spark, warehouse, model):
    unique_checks = [
        check for check in get_model_checks(model) if check.name == "unique"
    ]
    with track_row_metrics(spark) as metrics:
        assert collect_sorted_values(
            run_checks(unique_checks, warehouse), "failures_cnt"
        ) == [0]
    assert metrics["shuffled_bytes"] / RIDES < 13


def test_unique_by_hash_counts_duplicate_keys_exactly(spark):
    df = make_df(
        spark, "key string", [(key,) for key in ("a", "a", "A", None, None, "", "", "")]
    )
    duplicates_df = checks.unique_by_hash(df, "key")
    assert dict(duplicates_df.collect()) == {"": 3, "a": 2}


def test_drift_detection_does_not_write_full_refresh(spark, export):
    with track_row_metrics(spark) as metrics:
        assert incremental_drift(spark, export).collect() == []
    assert RIDES <= metrics["written"] < 1.1 * RIDES


def test_gated_runs_stay_within_io_budget(spark, export):
    with track_row_metrics(spark) as metrics:
        statuses_df = queries.scheduled_runs_gated(spark, export)
    assert set(collect_sorted_values(statuses_df, "run_number")) == {1, 2}
    assert metrics["moved_bytes"] / RIDES < 320


def test_deploy_rebuilds_fact_table_within_shuffle_budget(spark, warehouse):
    with track_row_metrics(spark) as metrics:
        jobs.deploy(
            spark, warehouse.folder, "new fact", ["fct_trips"], full_refresh=True
        )
    assert warehouse["fct_trips"].count() == RIDES <= metrics["written"]
    assert metrics["shuffled_bytes"] / RIDES < 65


def test_incremental_run_writes_each_in_scope_ride_once(spark, export):
    with track_row_metrics(spark) as metrics:
        rides_df = queries.trips_deduplicated_incremental(spark, export)
    assert rides_df.count() == RIDES <= metrics["written"] < 1.1 * RIDES
    assert metrics["shuffled_bytes"] / RIDES < 70


def test_incremental_run_shuffles_and_writes_timestamps_compactly(spark, export):
    with track_row_metrics(spark) as metrics:
        rides_df = queries.trips_deduplicated_incremental(spark, export)
    assert rides_df.count() == RIDES
    assert metrics["moved_bytes"] / RIDES < 74


def test_station_day_rerun_adds_little_io_to_initial_build(spark, export):
    with track_row_metrics(spark) as metrics:
        corrected_ids = collect_sorted_values(
            queries.station_day_rerun(spark, export), "station_id"
        )
    assert set(corrected_ids) == {"2.01"}
    assert metrics["moved_bytes"] / RIDES < 280


def test_daily_station_report_refresh_stays_within_io_budget(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    station_days = 400_000
    trips_df = spark.range(station_days, numPartitions=2).orderBy(F.xxhash64("id"))
    trips_df = trips_df.selectExpr(
        "string(id % 2000) AS start_station_id",
        "start_station_id AS end_station_id",
        "date_add(DATE '2025-06-01', int(id div 2000)) AS started_date_local",
        "started_date_local AS ended_date_local",
        "'member' AS rider_type",
        "'classic_bike' AS rideable_type",
    )
    stations_df = spark.range(2000).selectExpr(
        "string(id) AS station_id",
        "md5(string(id)) AS station_name",
        "40 + id / 9700 AS station_lat",
        "-74 + id / 8900 AS station_lng",
    )
    warehouse.table("fct_station_daily").overwrite(fct_station_daily(trips_df))
    warehouse.table("dim_stations").overwrite(stations_df.to(schemas.DIM_STATIONS))
    warehouse.table("dim_date").overwrite(dim_date(spark, date(2026, 1, 1)))
    with track_row_metrics(spark) as metrics:
        warehouse.refresh("rpt_station_daily")
    assert warehouse["rpt_station_daily"].count() == station_days
    assert metrics["moved_bytes"] / station_days < 4


def test_initial_build_plus_daily_run_stays_within_io_budget(
    spark, export, first_build
):
    warehouse, build_metrics = first_build
    with track_row_metrics(spark) as daily_metrics:
        assert (
            sum(
                jobs.run_daily_stations(spark, export, warehouse.folder).loaded.values()
            )
            == 2
        )
    assert (build_metrics["moved_bytes"] + daily_metrics["moved_bytes"]) / RIDES < 280


def test_station_history_shuffles_unchanged_listings_once_and_compressed(spark):
    listing_count = 100_000
    staged_df = spark.range(listing_count + 10, numPartitions=2).selectExpr(
        "string(id % 2000) AS station_id",
        "md5(station_id) AS gbfs_station_id",
        "sha1(station_id) AS station_name",
        "'70' AS region_id",
        f"if(id < {listing_count}, 20L, 30L) AS capacity",
        "false AS is_charging",
        "40 + id % 2000 / 9700 AS station_lat",
        "-74 + id % 2000 / 8900 AS station_lng",
        f"date_add(DATE '2026-01-01', int(id % {listing_count} div 2000)) AS _snapshot_date",
    )
    with track_row_metrics(spark) as metrics:
        capacities = collect_sorted_values(snp_stations(staged_df), "capacity")
    assert sorted(capacities) == [20] * 2000 + [30] * 10
    assert metrics["shuffled_bytes"] / listing_count < 32
