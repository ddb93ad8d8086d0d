"""Streaming results must match batch results across micro-batch splits, restarts and replays."""

from datetime import date
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import AnalysisException

from tests.support.compare import collect_sorted_values
from tests.support.expected import assert_matches_reference
from tests.support.metrics import track_row_metrics
from tests.support.samples import (
    add_to_export,
    csv_text,
    exported_rows,
    feed_json,
    make_feed_fetch,
    make_table_df,
    make_landed_file,
    make_listing,
    make_trip,
    to_utc_datetime,
)
from tests.support.stops import fail_before_publishing
from tripmart.models.stations import backdate_station_versions
from tripmart.operators.history import with_text_bounds
from tripmart.plans.live import LiveModels
from tripmart.plans.warehouse import Warehouse
from tripmart.sources.exports import stream_export
from tripmart.sources.landing import stream_landed
from tripmart.streaming.labels import StationLabelsJob
from tripmart.streaming.landed import StationFeedsJob, TripFilesJob
from tripmart.streaming.monitors import BatchQualityJob, DrainAlertsJob
from tripmart.streaming.rides import HourlyDemandJob, LatestTripsJob


def out_of_order_batches(export_dir, table_name):
    rows = exported_rows(export_dir, table_name)
    Random(3).shuffle(rows)
    return rows[0::3], rows[1::3], rows[2::3]


@pytest.mark.parametrize(
    ("query", "job_type", "source", "last_written"),
    [
        ("stream_latest_trips", LatestTripsJob, "raw_trips", "rides"),
        ("stream_hourly_demand", HourlyDemandJob, "raw_trips", "rides"),
        ("stream_station_drain_alerts", DrainAlertsJob, "raw_trips", "drain_alerts"),
        ("stream_batch_quality", BatchQualityJob, "raw_trips", "batch_quality"),
        ("stream_trip_files", TripFilesJob, "trip_csv_files", "fct_trips"),
        ("stream_station_feeds", StationFeedsJob, "station_feeds", "snp_stations"),
    ],
)
def test_out_of_order_batches_match_reference_after_restart(
    spark, awkward_dir, tmp_path, query, job_type, source, last_written
):
    def run_stream():
        stream_df = stream_export(
            spark, str(tmp_path / "landing"), source, files_per_delivery=1
        )
        return job_type(spark, str(tmp_path / "job")).catch_up(stream_df)

    first_batch, *later_batches = out_of_order_batches(awkward_dir, source)
    add_to_export(tmp_path / "landing", source, first_batch)
    run_stream()
    for batch in later_batches:
        add_to_export(tmp_path / "landing", source, batch)
    with fail_before_publishing(last_written):
        run_stream()
    result_df = (
        with_text_bounds(run_stream()) if job_type is StationFeedsJob else run_stream()
    )
    assert_matches_reference(query, result_df.toArrow(), awkward_dir)


@pytest.mark.usefixtures("without_broadcasts")
def test_label_writes_are_idempotent_on_batch_replay(spark, awkward_dir, tmp_path):
    history_df = backdate_station_versions(
        LiveModels(spark, awkward_dir)["snp_stations"]
    )
    for batch_id, batch in enumerate(out_of_order_batches(awkward_dir, "raw_trips")):
        add_to_export(tmp_path, "raw_trips", batch)
        job = StationLabelsJob(spark, str(tmp_path / "job"), history_df)
        result_df = job.catch_up(stream_export(spark, str(tmp_path), "raw_trips"))
        # Without its commit file, Spark treats the micro-batch as incomplete and replays it.
        for commit_file in (f"{batch_id}", f".{batch_id}.crc"):
            Path(job.checkpoint, "commits", commit_file).unlink()
    assert_matches_reference(
        "stream_trips_station_lookup", result_df.toArrow(), awkward_dir
    )


def test_hourly_demand_applies_corrections_and_ignores_stale_duplicates(
    spark, tmp_path
):
    job = HourlyDemandJob(spark, str(tmp_path))
    batches = [
        [
            make_trip("other", "2025-11"),
            make_trip("r", "2026-01", at="2026-01-10 07:45"),
        ],
        [make_trip("r", "2026-02", at="2026-01-10 09:00", until="2026-01-10 09:10")],
        [make_trip("r", "2025-12")],
    ]
    job.apply(make_table_df(spark, "raw_trips", batches[0]), 0)
    unaffected_files = job.rides.read_partitions([date(2025, 11, 10)]).inputFiles()
    for batch_id in (1, 1, 2, 2):
        job.apply(make_table_df(spark, "raw_trips", batches[batch_id]), batch_id)
    totals = collect_sorted_values(
        job.result(), "hour_of_day", "trips_cnt", "duration_minutes_under_24h_sum"
    )
    assert totals == [(8, 1, 15.0), (9, 1, 10.0)]
    assert job.rides.partitions() == [date(2025, 11, 10), date(2026, 1, 10)]
    assert unaffected_files and set(unaffected_files) <= set(
        job.rides.read().inputFiles()
    )


def test_arrival_in_next_month_retracts_alerts_for_its_windows(spark, tmp_path):
    job = DrainAlertsJob(spark, str(tmp_path))
    departures = [
        make_trip(ride_id, start="S", end=None, at="2026-01-31 18:40")
        for ride_id in "aabc"
    ]
    job.apply(make_table_df(spark, "raw_trips", departures), 0)
    assert collect_sorted_values(job.result(), "net_flow") == [-3] * 4
    arrival = make_trip("d", start=None, end="S", until="2026-01-31 19:05")
    job.apply(make_table_df(spark, "raw_trips", [arrival]), 1)
    assert collect_sorted_values(job.result(), "window_end") == [
        to_utc_datetime("2026-01-31 23:45"),
        to_utc_datetime("2026-02-01"),
    ]


def test_older_batches_are_rewritten_only_when_affected_by_new_file(spark, tmp_path):
    job = TripFilesJob(spark, str(tmp_path))
    batch_ids = iter(range(100))

    def ingest_file(path, *trips):
        batch_id = next(batch_ids)
        file = make_landed_file(batch_id, path, csv_text(trips))
        job.apply(make_table_df(spark, "trip_csv_files", [file]), batch_id)
        rides = collect_sorted_values(
            job.result(), "ride_id", "start_station_id", "_batch_month"
        )
        return [
            (ride_id, station_id, batch_month.month)
            for ride_id, station_id, batch_month in rides
        ]

    january_rows = [("a", "5.1", 1), ("b", "1.01", 1)]
    assert (
        ingest_file("202601/x.csv", make_trip("a", start="5.1"), make_trip("b"))
        == january_rows
    )
    january_files = job.result().inputFiles()
    assert ingest_file("202603/x.csv", make_trip("c")) == [
        *january_rows,
        ("c", "1.01", 3),
    ]
    assert set(january_files) <= set(job.result().inputFiles())

    assert ingest_file("202603/x.csv", make_trip(None, start="5.10")) == [
        ("a", "5.10", 1),
        january_rows[1],
    ]
    assert ingest_file("202603/x.csv", make_trip("c")) == [
        *january_rows,
        ("c", "1.01", 3),
    ]
    assert ingest_file("202603/x.csv", make_trip("b")) == [
        january_rows[0],
        ("b", "1.01", 3),
    ]
    assert ingest_file("202603/y.csv", make_trip("faulty", end_lat="?")) == january_rows


def test_second_fetch_overwrites_same_day_changes(spark, tmp_path):
    job = StationFeedsJob(spark, str(tmp_path))
    north_feed = feed_json([make_listing("N")])
    south_feed = feed_json([make_listing("S")])
    batches = [
        [
            make_feed_fetch(1, "2026-03-01 06:00", north_feed),
            make_feed_fetch(2, "2026-03-01 06:00", south_feed, "south"),
        ],
        [
            make_feed_fetch(
                3, "2026-03-02 06:00", feed_json([make_listing("N", capacity=1)])
            )
        ],
        [
            make_feed_fetch(4, "2026-03-02 09:00", north_feed),
            make_feed_fetch(5, "2026-03-02 09:00", south_feed, "south"),
        ],
    ]
    for batch_id in (0, 1, 2, 2):
        job.apply(make_table_df(spark, "station_feeds", batches[batch_id]), batch_id)
    assert collect_sorted_values(
        with_text_bounds(job.result()), "station_id", "valid_from", "valid_to"
    ) == [
        (station_id, "2026-03-01 00:00:00", "9999-12-31 00:00:00")
        for station_id in "NS"
    ]


def test_stream_ingests_plain_files_and_is_noop_without_new_files(spark, tmp_path):
    def write_and_ingest(path, ride_id):
        file = tmp_path / "trip_csv_files" / path
        file.parent.mkdir(parents=True)
        file.write_text(csv_text([make_trip(ride_id)]))
        return collect_sorted_values(job.catch_up(read_stream()), "ride_id")

    def read_stream():
        return stream_landed(spark, str(tmp_path), "trip_csv_files")

    job = TripFilesJob(spark, str(tmp_path / "job"))
    assert write_and_ingest("delivery=1/202601/a b.csv", "first") == ["first"]
    assert write_and_ingest("delivery=2/202601/a b.csv", "second") == ["second"]
    version = job.warehouse.table("fct_trips").version
    job.catch_up(read_stream())
    assert job.warehouse.table("fct_trips").version == version


def test_missing_source_path_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        stream_landed(spark, str(tmp_path), "station_feeds")


def test_file_stream_rejects_table_populated_by_other_loads(spark, tmp_path):
    raw_trips = Warehouse(spark, str(tmp_path)).raw_table("raw_trips")
    raw_trips.overwrite(make_table_df(spark, "raw_trips", [make_trip()]))
    with pytest.raises(ValueError, match="did not come through this stream"):
        TripFilesJob(spark, str(tmp_path))


def test_feed_stream_preserves_snapshots_from_other_loads(spark, tmp_path, caplog):
    job = StationFeedsJob(spark, str(tmp_path))
    existing_df = make_table_df(
        spark, "raw_stations", [make_listing("N"), make_listing("S")]
    )
    job.warehouse.raw_table("raw_stations").overwrite(existing_df)
    job.warehouse.refresh("snp_stations")
    fetches = [
        make_feed_fetch(1, "2026-03-01 09:00", feed_json([make_listing("N")])),
        make_feed_fetch(
            2,
            "2026-03-02 06:00",
            feed_json([make_listing("N"), make_listing("S"), make_listing("new")]),
        ),
    ]
    job.apply(make_table_df(spark, "station_feeds", fetches), 0)
    versions = collect_sorted_values(
        with_text_bounds(job.result()), "station_id", "_snapshot_date", "valid_to"
    )
    assert [
        (station_id, snapshot_date.day, valid_to[:4])
        for station_id, snapshot_date, valid_to in versions
    ] == [
        ("N", 1, "9999"),
        ("S", 1, "9999"),
        ("new", 2, "9999"),
    ]
    assert "Refused the feeds of 2026-03-01" in caplog.text


@pytest.mark.parametrize("job_type", [LatestTripsJob, HourlyDemandJob, DrainAlertsJob])
def test_new_ride_rewrites_only_its_date_partition(spark, tmp_path, job_type):
    def make_indexed_trip(index):
        day = f"2026-01-{index % 28 + 1:02}"
        return make_trip(str(index), at=f"{day} 08:00", until=f"{day} 08:15")

    job = job_type(spark, str(tmp_path))
    job.apply(make_table_df(spark, "raw_trips", map(make_indexed_trip, range(280))), 0)
    with track_row_metrics(spark) as metrics:
        job.apply(make_table_df(spark, "raw_trips", [make_indexed_trip(280)]), 1)
    assert 10 < metrics["written"] < 30


def test_plain_file_is_parsed_only_once(spark, tmp_path):
    job = TripFilesJob(spark, str(tmp_path / "job"))
    (month_dir := tmp_path / "trip_csv_files" / "202601").mkdir(parents=True)
    for name in "ab":
        (month_dir / f"{name}.csv").write_text(csv_text([make_trip(name)]))
        result_df = job.catch_up(stream_landed(spark, str(tmp_path), "trip_csv_files"))
        # Corrupt the file so that parsing it again would reject the month.
        (month_dir / f"{name}.csv").write_text("unreadable")
    assert collect_sorted_values(result_df, "ride_id") == ["a", "b"]
