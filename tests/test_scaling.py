"""Scalability tests for scan, shuffle and broadcast behavior."""

import re
from collections import Counter
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support.compare import collect_sorted_values
from tests.support.expected import assert_matches_reference
from tests.support.metrics import track_row_metrics
from tests.support.samples import (
    exported_rows,
    make_table_df,
    make_listing,
    month,
    make_trip,
    write_export,
)
from tripmart.analytics.rebalancing import truck_tours, weekly_moves
from tripmart.models.trips import DEDUP_ORDER_COLUMNS
from tripmart.operators.joins import HOT_KEY_SETTING, join_lookup
from tripmart.operators.matching import assign_queue_positions
from tripmart.operators.materialize import (
    BROADCAST_LIMIT_SETTING,
    materialize_with_stats,
)
from tripmart.operators.ranking import keep_latest
from tripmart.plans.catalog import MODELS
from tripmart.plans.jobs import update_trip_tables
from tripmart.plans.live import LiveModels
from tripmart.plans.warehouse import Warehouse
from tripmart.quality.suite import get_model_checks, run_checks
from tripmart.queries import QUERIES
from tripmart.session import run_concurrently
from tripmart.sources.landing import read_archives_for_month, read_feeds_after
from tripmart.storage.scratch import new_scratch_path, ensure_checkpoint_dir


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def count_operators(plan):
    return Counter(re.findall(r"^\(\d+\) (\w+(?: parquet)?)", plan, re.MULTILINE))


def test_station_daily_fact_prunes_columns_and_shuffles_once(spark, sample_dir, capsys):
    plan = get_query_plan(LiveModels(spark, sample_dir)["fct_station_daily"], capsys)
    # Rides are partitioned by whether they have a short id. Each partition is scanned once.
    partition_filters = re.findall(r"PartitionFilters:.*, (NOT )?is_suspect", plan)
    assert (sorted(partition_filters), count_operators(plan)["Scan parquet"]) == (
        ["", "NOT "],
        2,
    )
    assert count_operators(plan)["Exchange"] == 1
    assert not re.search(r"ReadSchema:.*(station_name|_lat)", plan)


def test_rides_are_partially_deduplicated_before_shuffle(spark, sample_dir, capsys):
    staged_df = LiveModels(spark, sample_dir)["stg_trips"]
    plan = get_query_plan(
        keep_latest(staged_df, ["ride_id"], DEDUP_ORDER_COLUMNS), capsys
    )
    assert re.search(r"row_number\(\), 1, Partial", plan)
    assert len(re.findall(r"hashpartitioning\(ride_id", plan)) == 1


@pytest.mark.parametrize("may_broadcast", [True, False])
@pytest.mark.parametrize(
    ("name", "passes"),
    [("trips_deduplicated", 4), ("fct_trips", 4), ("trips_station_as_of", 7)],
)
def test_trip_scan_count_is_bounded(
    spark, request, sample_dir, name, passes, may_broadcast
):
    if not may_broadcast:
        request.getfixturevalue("without_broadcasts")
    with track_row_metrics(spark) as metrics:
        result_df = QUERIES[name](spark, sample_dir)
        if name not in MODELS:
            result_df.write.format("noop").mode("overwrite").save()
    assert (
        2
        < metrics["read"] / len(exported_rows(sample_dir, "raw_trips"))
        <= passes + 0.1
    )


def test_not_null_check_passes_using_only_file_statistics(spark, tmp_path):
    export_dir = write_export(tmp_path, raw_trips=[make_trip("a"), make_trip("b")])
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.raw_table("raw_trips").adopt(f"{export_dir}/raw_trips.parquet")
    update_trip_tables(warehouse)
    row_checks = [check for check in get_model_checks("fct_trips") if check.offends]
    with track_row_metrics(spark) as metrics:
        assert collect_sorted_values(
            run_checks(row_checks, warehouse), "failures_cnt"
        ) == [0]
    assert (metrics["read"], warehouse["fct_trips"].count()) == (0, 2)


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("partitions", [1, 32])
def test_skewed_join_key_is_spread_across_tasks(spark, partitions):
    spark.conf.set(BROADCAST_LIMIT_SETTING, "1000")
    spark.conf.set(HOT_KEY_SETTING, "10000")
    ids_df = spark.range(400_000, numPartitions=partitions)
    facts_df = ids_df.selectExpr("id % 1 AS key", "md5(string(id)) AS payload")
    lookup = materialize_with_stats(
        spark.range(100).selectExpr("id", "id + 10 AS value")
    )
    joined_df = join_lookup(facts_df, lookup, {"key": "id"}, {"value": "value"})
    by_task = joined_df.withColumn("task", F.spark_partition_id()).groupBy(
        "task", "value"
    )
    sizes = collect_sorted_values(
        by_task.agg(F.count_if(F.col("payload") != "").alias("size")), "value", "size"
    )
    assert not lookup.fits_broadcast and len(sizes) <= 8
    assert sum(size for value, size in sizes if value == 10) == 400_000
    assert max(size for _, size in sizes) < 160_000


@pytest.mark.usefixtures("without_broadcasts")
def test_results_match_reference_with_broadcasts_disabled(spark, awkward_dir):
    query_names = (
        "trips_station_as_of",
        "station_history_merge",
        "stations_quarantine",
        "duplicate_rides_audit",
        "dockless_ends_nearest_station",
        "rebalancing_zones",
        "ride_time_to_charging",
        "load_trip_archives",
        "rebalancing_candidates",
        "trips_deduplicated_incremental",
        "fct_trips_incremental",
        "monthly_trips_job",
    )
    tasks = (
        lambda name=name: QUERIES[name](spark, awkward_dir).toArrow()
        for name in query_names
    )
    for name, result in zip(query_names, run_concurrently(spark, *tasks), strict=True):
        assert_matches_reference(name, result, awkward_dir)


def test_incremental_run_does_not_read_finalized_batches(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))

    def load_trips(*trips):
        warehouse.raw_table("raw_trips").replace_partitions(
            make_table_df(spark, "raw_trips", trips)
        )
        update_trip_tables(warehouse)

    load_trips(make_trip("a", "2026-01", start="7.70"), make_trip("b", "2026-02"))
    load_trips(make_trip("c", "2026-03"))
    # Corrupt the January files so that reading any of them would fail the run.
    january_files = list(tmp_path.glob("*/*/_batch_month=2026-01-01/*.parquet"))
    for file in january_files:
        file.write_text("unreadable")
    load_trips(make_trip("d", "2026-04", start="7.7"))

    recent_df = warehouse["fct_trips"].where("_batch_month > '2026-02-01'")
    assert len(january_files) == 3
    assert collect_sorted_values(recent_df, "ride_id", "start_station_id") == [
        ("c", "1.01"),
        ("d", "7.70"),
    ]


def test_date_range_filter_is_pushed_down_to_fact_scan(spark, sample_dir, capsys):
    plan = get_query_plan(
        QUERIES["fct_trips_date_range_read"](spark, sample_dir), capsys
    )
    assert re.search(r"PushedFilters:.*LessThanOrEqual\(started_date_local", plan)


def test_scratch_path_uses_checkpoint_dir_with_no_local_fallback_on_cluster(spark):
    assert new_scratch_path(spark, "any").startswith(ensure_checkpoint_dir(spark))
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=cluster_context, conf={}))


def test_large_station_deficit_is_split_across_truck_tours(spark):
    stations_df = spark.range(2001).selectExpr(
        "string(id) AS station_id",
        "40.7 + id % 50 / 1e3 AS station_lat",
        "-74 + id div 50 / 1e3 AS station_lng",
        "20 AS capacity",
        "DATE '2026-01-05' AS date_day",
        "bigint(if(id = 0, -6001, 3)) AS net_flow",
    )
    tours_df = truck_tours(
        stations_df.select("station_id", "date_day", "net_flow"), stations_df
    )
    totals_df = tours_df.groupBy("tour_id").agg(
        F.sum("bikes_dropped_off"), F.sum("unserved_bikes")
    )
    _, dropped_off, unserved = zip(*totals_df.collect(), strict=True)
    assert (sum(dropped_off), max(dropped_off), sum(unserved)) == (6000, 75, -1)


@pytest.mark.usefixtures("without_broadcasts")
def test_partitioned_queue_positions_match_single_pass_result(spark):
    rng = Random(3)
    rows = [
        (n % 2, rng.randrange(9), n, rng.choice([-4, -1, 2, 5])) for n in range(300)
    ]
    queue_lengths, start_offsets = Counter(), {}
    for group, _, member, balance in sorted(rows):
        start_offsets[member] = queue_lengths[group, balance > 0]
        queue_lengths[group, balance > 0] += abs(balance)
    expected = []
    for group, _, member, balance in rows:
        available = max(queue_lengths[group, balance < 0] - start_offsets[member], 0)
        expected.append(
            (member, group, start_offsets[member], min(abs(balance), available))
        )

    members_df = spark.createDataFrame(rows, ["group", "slice", "member", "balance"])
    queues_df = assign_queue_positions(
        members_df, ["group"], ["slice"], "member", "balance"
    )
    assert (
        sorted(collect_sorted_values(queues_df, "member", "leader", "first", "served"))
        == expected
    )


def test_moves_for_colocated_stations_match_reference(spark, tmp_path):
    rng = Random(6)
    # Two locations shared by many stations, and two more that are only ten centimetres apart.
    latitudes = [40.75, 40.753, 40.756, 40.756001]
    listings = [make_listing(f"{i}.01", lat=rng.choice(latitudes)) for i in range(60)]
    station_ids = [row["short_name"] for row in listings]
    rides = [
        make_trip(
            str(i), rng.choice(["2026-01", "2026-02"]), *rng.choices(station_ids, k=2)
        )
        for i in range(700)
    ]
    export_dir = write_export(tmp_path, raw_trips=rides, raw_stations=listings)
    moves_df = QUERIES["rebalancing_moves"](spark, export_dir)
    assert_matches_reference("rebalancing_moves", moves_df.toArrow(), export_dir)


@pytest.mark.parametrize(
    "latitude",
    ["0d", "if(id = 0, 1e-6, 0d)", "id % 2 * 1e-3"],
    ids=["one site", "one station beside it", "two sites"],
)
def test_placeholder_coordinates_do_not_cause_cartesian_product(spark, latitude):
    moves_df = compute_weekly_moves(spark, 100_000, latitude, "if(id % 2 = 0, 3, -2)")
    assert moves_df.agg(F.sum("bikes_cnt")).first()[0] == 100_000


def test_long_chain_of_dependent_moves_converges_in_few_iterations(spark):
    increasing_gap_latitude = "40 + id * 0.002 + id * id * 0.00001"
    moves_df = compute_weekly_moves(
        spark, 200, increasing_gap_latitude, "if(id = 0, 1, if(id % 2 = 0, 2, -2))"
    )
    assert collect_sorted_values(moves_df, "bikes_cnt") == [1] * 199
    assert len({file.rpartition("/")[0] for file in moves_df.inputFiles()}) <= 6


def compute_weekly_moves(spark, num_stations, latitude_expr, net_flow_expr):
    stations_df = spark.range(num_stations).selectExpr(
        "string(id) AS station_id",
        f"double({latitude_expr}) AS station_lat",
        "0d AS station_lng",
        "20 AS capacity",
        "DATE '2026-01-05' AS date_day",
        f"bigint({net_flow_expr}) AS net_flow",
    )
    return weekly_moves(
        stations_df.select("station_id", "date_day", "net_flow"), stations_df
    )


def test_incremental_loads_skip_older_landed_files(spark, tmp_path, capsys):
    paths = (
        "trip_archives/202601-a.zip",
        "trip_archives/202602-a.zip",
        "station_feeds/a.json",
    )
    for path in paths:
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).write_text("never parsed")
    landing_dir = str(tmp_path)
    assert (
        len(read_archives_for_month(spark, landing_dir, month("2026-02")).inputFiles())
        == 1
    )
    assert read_archives_for_month(spark, landing_dir, month("2026-03")).count() == 0
    plan = get_query_plan(
        read_feeds_after(spark, landing_dir, month("2026-02")), capsys
    )
    assert re.search(r"PushedFilters:.*GreaterThanOrEqual\(modificationTime", plan)
