"""Tests for the models' business rules, with one worked example per rule."""

from datetime import date
from math import inf, nan

import pytest

from tests.support.compare import collect_rows, collect_sorted_values
from tests.support.samples import (
    to_datetime,
    make_table_df,
    make_listing,
    month,
    make_trip,
    to_utc_datetime,
)
from tripmart.analytics.routes import trips_station_as_of
from tripmart.models import reports, stations, trips
from tripmart.models.dates import dim_date
from tripmart.models.staging import stg_stations, stg_trips
from tripmart.operators.history import with_text_bounds
from tripmart.plans.incremental import update_deduplicated_trips
from tripmart.plans.warehouse import Warehouse


def stage_trips(spark, *rows):
    return stg_trips(make_table_df(spark, "raw_trips", rows))


def stage_stations(spark, *rows):
    return stg_stations(make_table_df(spark, "raw_stations", rows))


@pytest.mark.parametrize(
    ("start", "end", "is_adjusted", "ended_at"),
    [
        ("2026-01-15 08:00", "2026-01-15 08:20", False, "2026-01-15 13:20"),
        ("2026-11-01 01:40", "2026-11-01 01:05", True, "2026-11-01 06:05"),
        ("2026-11-01 00:55", "2026-11-01 01:30", False, "2026-11-01 05:30"),
        ("2026-03-08 01:55", "2026-03-08 02:30", False, "2026-03-08 07:30"),
        (
            "2026-07-01 12:00",
            "2026-07-01 11:00:00.001",
            True,
            "2026-07-01 16:00:00.001",
        ),
        ("2026-07-01 12:00", "2026-07-01 11:00", False, "2026-07-01 15:00"),
        (None, "2026-07-01 11:00", None, "2026-07-01 15:00"),
    ],
)
def test_local_times_are_converted_to_utc(spark, start, end, is_adjusted, ended_at):
    result = stage_trips(
        spark, make_trip(started_at=to_datetime(start), ended_at=to_datetime(end))
    )
    assert collect_sorted_values(
        result, "is_dst_adjusted", "ended_at", "ended_at_local"
    ) == [(is_adjusted, to_utc_datetime(ended_at), to_datetime(end))]


def test_durations_count_whole_elapsed_seconds(spark):
    enriched = trips.trips_enriched(
        stage_trips(
            spark,
            make_trip("a", at="2026-01-10 08:00:00.9", until="2026-01-10 08:00:02.1"),
            make_trip("b", at="2026-01-10 08:00", until="2026-01-11 08:00:00.9"),
            make_trip("c", at="2026-01-10 08:00", until="2026-01-11 08:01"),
            make_trip("d", at="2026-03-08 01:50", until="2026-03-08 03:10"),
            make_trip("e", ended_at=None),
        )
    )
    assert collect_sorted_values(
        enriched, "ride_id", "duration_minutes", "is_over_24h"
    ) == [
        ("a", 1 / 60, False),
        ("b", 1440, False),
        ("c", 1441, True),
        ("d", 20, False),
        ("e", None, None),
    ]


def test_trip_with_null_stations_is_not_a_round_trip(spark):
    routes = {"a": ("S", "S"), "b": ("S", "T"), "c": ("S", None), "d": (None, None)}
    rows = (
        make_trip(ride_id, start=start, end=end)
        for ride_id, (start, end) in routes.items()
    )
    enriched = trips.trips_enriched(stage_trips(spark, *rows))
    flags = collect_sorted_values(enriched, "is_round_trip", "has_end_station")
    assert flags == [(False, False), (False, False), (False, True), (True, True)]


def test_distance_is_null_unless_all_coordinates_are_finite(spark):
    end_coords = [
        (40.76, -73.98),
        (40.75, -73.99),
        (-40.75, 106.01),
        (None, 0.0),
        (nan, 0.0),
        (0.0, inf),
    ]
    rows = (make_trip(end_lat=lat, end_lng=lng) for lat, lng in end_coords)
    distances = collect_sorted_values(
        trips.trips_enriched(stage_trips(spark, *rows)), "distance_km"
    )
    assert distances == pytest.approx([None, None, None, 0, 1.394964, 20015.114])


def test_deduplication_prefers_latest_file_and_repairs_station_ids_from_dropped_rows(
    spark,
):
    result = trips.trips_deduplicated(
        stage_trips(
            spark,
            make_trip("a", "2026-04", start="12.30", _source_file="trips_99.csv"),
            make_trip("a", "2026-05", start="loses", _source_file="trips_10.csv"),
            make_trip(
                "a", "2026-05", start="12.3", end="45.6", _source_file="trips_9.csv"
            ),
            make_trip("b", start="12.3\n", end="12.3"),
            make_trip(None),
        )
    )
    assert collect_sorted_values(
        result, "ride_id", "start_station_id", "end_station_id"
    ) == [
        ("a", "12.30", "45.6"),
        ("b", "12.3\n", "12.30"),
    ]


def test_partition_is_dropped_when_all_its_rides_are_superseded(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path)).table("trips_deduplicated")
    april_trip = make_trip("a", "2026-04")
    may_trip = make_trip("a", "2026-05")
    update_deduplicated_trips(table, stage_trips(spark, april_trip))
    for _ in range(2):
        update_deduplicated_trips(
            table, stage_trips(spark, april_trip, may_trip, make_trip(None, "2026-05"))
        )
        assert (
            collect_sorted_values(table.read(), "_batch_month")
            == table.partitions()
            == [month("2026-05")]
        )
    assert table.notes["rows_without_ride_id"] == 1


def test_full_refresh_discards_station_ids_from_replaced_batches(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path)).table("trips_deduplicated")
    february_trip = make_trip("b", "2026-02")
    march_trip = make_trip("c", "2026-03", start="7.7")
    for _ in range(2):
        update_deduplicated_trips(
            table, stage_trips(spark, make_trip("a", start="7.70"), february_trip)
        )
    update_deduplicated_trips(
        table, stage_trips(spark, make_trip("a"), february_trip), full_refresh=True
    )
    update_deduplicated_trips(
        table, stage_trips(spark, make_trip("a"), february_trip, march_trip)
    )
    assert collect_sorted_values(table.read(), "start_station_id") == [
        "1.01",
        "1.01",
        "7.7",
    ]


def test_trip_spanning_midnight_counts_departure_and_arrival_on_separate_days(spark):
    overnight_trip = make_trip(
        start="A", end="B", at="2026-01-10 23:50", until="2026-01-11 00:10"
    )
    daily = reports.fct_station_daily(
        trips.trips_enriched(stage_trips(spark, overnight_trip))
    )
    assert collect_sorted_values(daily, "station_id", "date_day", "net_flow") == [
        ("A", date(2026, 1, 10), -1),
        ("B", date(2026, 1, 11), 1),
    ]


@pytest.fixture
def comings_and_goings(spark):
    return stage_stations(
        spark,
        make_listing("S", "2026-03-01", region_id=None, lat=nan),
        make_listing(
            "S", "2026-03-02", region_id=None, lat=nan, station_id="renumbered"
        ),
        make_listing("S", "2026-03-05"),
        make_listing(None, "2026-03-06"),
        make_listing("S", "2026-03-07", capacity=9),
    )


def test_history_tracks_updates_deletes_and_reinserts(comings_and_goings):
    versions = with_text_bounds(stations.snp_stations(comings_and_goings))
    assert collect_sorted_values(
        versions, "valid_from", "valid_to", "gbfs_station_id"
    ) == [
        ("2026-03-01 00:00:00", "2026-03-05 00:00:00", "feed-S"),
        ("2026-03-05 00:00:00", "2026-03-06 00:00:00", "feed-S"),
        ("2026-03-07 00:00:00", "9999-12-31 00:00:00", "feed-S"),
    ]


def test_as_of_join_matches_station_version_valid_at_trip_time(
    spark, comings_and_goings
):
    staged_trips = stage_trips(
        spark,
        make_trip("before the feed", start="S", at="2025-06-01 12:00"),
        make_trip("in the gap", start="S", at="2026-03-06 18:59:59.999"),
        make_trip("on the return", start="S", at="2026-03-06 19:00"),
    )
    history = stations.dim_stations_history(
        stations.snp_stations(comings_and_goings),
        stations.stations_from_trips(staged_trips),
    )
    result = trips_station_as_of(staged_trips, history)
    assert collect_sorted_values(
        result, "ride_id", "start_capacity", "end_station_name"
    ) == [
        ("before the feed", 20, "Station 2.02"),
        ("in the gap", None, "Station 2.02"),
        ("on the return", 9, "Station 2.02"),
    ]


def test_calendar_year_and_iso_week_can_differ(spark):
    assert collect_rows(dim_date(spark, date(2026, 1, 4), start=date(2027, 1, 3))) == [
        {
            "date_day": date(2027, 1, 3),
            "year": 2027,
            "quarter": 1,
            "month": 1,
            "month_name": "January",
            "iso_week": 53,
            "day_of_week": 1,
            "day_name": "Sunday",
            "is_weekend": True,
            "month_start_date": date(2027, 1, 1),
            "week_start_date": date(2026, 12, 28),
        }
    ]
    assert dim_date(spark, date(2020, 1, 1)).count() == 0
