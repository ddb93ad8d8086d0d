"""Tests for parsing source data. The malformed files and documents are synthetic."""

import csv
import io
import json
import os
import re
import zipfile
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support.compare import assert_same_rows, collect_rows, collect_sorted_values
from tests.support.samples import (
    csv_text,
    make_archive_download,
    feed_json,
    make_feed_fetch,
    make_table_df,
    make_landed_file,
    make_listing,
    month,
    make_trip,
    to_utc_datetime,
    make_zip,
)
from tripmart import schemas
from tripmart.plans import loads
from tripmart.plans.warehouse import Warehouse
from tripmart.sources import queries
from tripmart.sources.landing import STREAMED_SCHEMES_SETTING, read_landed
from tripmart.sources.pieces import RECORD_PATTERN, iter_csv_chunks
from tripmart.sources.station_feed import parse_station_feeds
from tripmart.sources.trip_archives import read_archived_records
from tripmart.sources.trip_csv import (
    read_trip_records,
    find_trip_file_faults,
    filter_trip_files,
)

COLUMNS = schemas.TRIP_RECORD.names
TRICKY_TEXT = st.none() | st.text('a0 ,"\\\n\r\t é\U0001f6b2', min_size=1, max_size=8)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    texts=st.lists(st.tuples(TRICKY_TEXT, TRICKY_TEXT), min_size=15, max_size=30),
    header=st.permutations([*COLUMNS, 'a "new", \ncolumn']),
    quoting=st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
    lead=st.sampled_from(["", "\ufeff", "\ufeff\r\n\n"]),
    piece_bytes=st.integers(1, 600),
)
def test_arbitrary_text_round_trips_through_csv_and_zip(
    spark, texts, header, quoting, lead, piece_bytes
):
    trips = [
        make_trip(ride_id, member_casual=rider_type) for ride_id, rider_type in texts
    ]
    archive = make_zip({"trips.csv": lead + csv_text(trips, header, quoting=quoting)})
    archives_df = make_table_df(
        spark, "trip_archives", [make_archive_download(1, "202601-trips.zip", archive)]
    )
    records_df = read_archived_records(archives_df, piece_bytes)
    assert_same_rows(
        collect_rows(
            records_df.where("record_number > 0").select("is_faulty", *COLUMNS)
        ),
        [
            {name: row.get(name, False) for name in ("is_faulty", *COLUMNS)}
            for row in trips
        ],
    )


def get_csv_errors(spark, **csv_by_name):
    files = [
        make_landed_file(0, f"202601/{name}.csv", text)
        for name, text in csv_by_name.items()
    ]
    return find_trip_file_faults(
        filter_trip_files(make_table_df(spark, "trip_csv_files", files))
    )


def test_timestamps_and_numbers_are_parsed_strictly(spark):
    invalid_timestamps = [
        "2026-01-05",
        "2026-01-05 08:15",
        "2026-01-05T08:15:00",
        "2026-01-05 08:15:00+01",
        "2026-01-05 24:00:00",
        "2026-01-05 08:15:60",
        "2026-02-29 08:15:00",
        "2026-01-05 08:15:00\n",
    ]
    invalid_numbers = [
        "NaN",
        "Infinity",
        "40,7",
        "40.7d",
        "0x1p3",
        " 40.7",
        "-",
        "1e999",
        "-1e999",
    ]
    rows = [
        make_trip(started_at=text)
        for text in (*invalid_timestamps, "2024-02-29 23:59:59.123456789")
    ]
    rows += [
        make_trip(end_lng=text) for text in (*invalid_numbers, "-.5", "+7", "1e-05")
    ]
    errors_df = get_csv_errors(spark, trips=csv_text(rows))
    assert collect_sorted_values(errors_df, "bad_text") == sorted(
        invalid_timestamps + invalid_numbers
    )


def test_errors_report_record_numbers_not_line_numbers(spark):
    valid_csv = csv_text([make_trip(start_station_name="two\nlines")])
    errors_df = get_csv_errors(
        spark,
        ragged=valid_csv + "\n\n" + "x," * 13 + '\n""\n',
        narrow=csv_text([make_trip(end_lat="unseen")], COLUMNS[1:]),
    )
    assert collect_sorted_values(
        errors_df, "file_path", "record_number", "column_name", "fault"
    ) == [
        ("202601/narrow.csv", 0, "ride_id", "missing_column"),
        ("202601/ragged.csv", 2, None, "field_count"),
        ("202601/ragged.csv", 3, None, "field_count"),
    ]
    assert collect_sorted_values(
        get_csv_errors(spark, empty=""), "column_name"
    ) == sorted(COLUMNS)


def test_file_truncated_inside_quotes_is_malformed(spark):
    text = csv_text([make_trip(), make_trip()], quoting=csv.QUOTE_ALL).removesuffix(
        'ber"\r\n'
    )
    assert collect_sorted_values(
        get_csv_errors(spark, cut=text), "record_number", "fault"
    ) == [(2, "field_count")]


def test_long_field_is_not_truncated(spark):
    long_name = 'a "quoted" line,\n' * 100_000
    file = make_landed_file(
        1, "202601/a.csv", csv_text([make_trip(end_station_name=long_name)])
    )
    records_df = read_trip_records(
        filter_trip_files(make_table_df(spark, "trip_csv_files", [file]))
    )
    assert collect_sorted_values(
        records_df.where("record_number = 1"), "end_station_name"
    ) == [long_name]


def test_corrupt_archive_rejects_only_its_month(spark, tmp_path):
    text = csv_text([make_trip(f"ride {i}") for i in range(50)])
    valid_zip = make_zip({"trips.csv": text})
    corrupt_zips = {
        "202602": valid_zip[:-30],
        "202603": valid_zip[:80] + b"garbled" + valid_zip[87:],
        "202604": make_zip({"trips.csv": text.encode() + b"\xff"}),
        "202605": make_zip({"inner.zip": b"no archive"}),
        "202606": make_zip(
            {"inner.zip": valid_zip, "lost.csv": text}, zipfile.ZIP_STORED
        )[:-500],
    }
    archives = [
        (f"{year_month}-a.zip", valid_zip) for year_month in ("202601", *corrupt_zips)
    ]
    archives += [
        (f"{year_month}-b.zip", content) for year_month, content in corrupt_zips.items()
    ]
    archives_df = make_table_df(
        spark,
        "trip_archives",
        [make_archive_download(i, *archive) for i, archive in enumerate(archives)],
    )
    table = Warehouse(spark, str(tmp_path)).raw_table("raw_trips")
    report = loads.load_trip_archives(
        archives_df, table, loaded_at=to_utc_datetime("2026-07-01 07:00")
    )
    assert (report.loaded, len(report.rejected)) == ({month("2026-01"): 50}, 5)
    assert report.rejected[month("2026-02")].endswith("202602-b.zip")
    assert set(
        collect_sorted_values(
            table.read(), "_source_file", "_batch_month", "_loaded_at"
        )
    ) == {("trips.csv", month("2026-01"), to_utc_datetime("2026-07-01 07:00"))}


def parsed_feeds(spark, *documents):
    fetches = [
        make_feed_fetch(fetch_id, "2026-03-01", text)
        for fetch_id, text in enumerate(documents)
    ]
    return collect_rows(
        parse_station_feeds(make_table_df(spark, "station_feeds", fetches)).orderBy(
            "fetch_id"
        )
    )


def feed_json_with_stations(listed):
    return f'{{"data": {{"stations": {listed}}}}}'


def test_feeds_with_invalid_structure_or_values_are_rejected(spark):
    invalid_stations = [
        "null",
        "{}",
        "[null]",
        "[7]",
        "[[]]",
        '[{"capacity": "20.5"}]',
        '[{"capacity": true}]',
        '[{"lat": "NaN"}]',
        '[{"capacity": 2.5}]',
        '[{"capacity": 99999999999999999999}]',
        '[{"lat": "north"}]',
        '[{"lat": NaN}]',
        '[{"is_charging": 2}]',
        '[{"name": {"en": "Elm St"}}]',
        "[{'name': 'Elm St'}]",
    ]
    valid_feed = feed_json_with_stations("[{}]")
    invalid_feeds = [
        "",
        "[]",
        f"[{valid_feed}]",
        valid_feed + valid_feed,
        valid_feed + "} and more",
        valid_feed[:-1],
    ]
    invalid_feeds += [
        valid_feed + ', "x": 1',
        valid_feed + ", 0]",
        valid_feed + ', "is_whole": true}',
    ]
    invalid_feeds.append('{"last_updated": 1e30, ' + valid_feed[1:])
    documents = [*map(feed_json_with_stations, invalid_stations), *invalid_feeds]
    results = zip(documents, parsed_feeds(spark, *documents), strict=True)
    assert [document for document, parsed in results if not parsed["problem"]] == []


def test_numbers_in_string_fields_preserve_formatting(spark):
    name = json.dumps('Café "name": 5')
    document = feed_json_with_stations(
        f'[{{"short_name":\n12.30, "name": {name}, "lat": 41, "new": [1]}}]'
    )
    [parsed] = parsed_feeds(spark, document)
    assert (parsed["problem"], parsed["_feed_last_updated"]) == (None, None)
    non_null_fields = {
        field: value
        for field, value in parsed["stations"][0].items()
        if value is not None
    }
    assert non_null_fields == {
        "short_name": "12.30",
        "name": 'Café "name": 5',
        "lat": 41.0,
    }


def test_later_empty_station_list_clears_daily_snapshot(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    table = warehouse.raw_table("raw_stations")
    fetches = [
        make_feed_fetch(1, "2026-03-01 06:00", feed_json([make_listing()])),
        make_feed_fetch(2, "2026-03-01 07:00", "<html>"),
        make_feed_fetch(3, "2026-03-01 08:00", feed_json([])),
    ]
    for num_fetches, expected_count in ((2, 1), (3, 0)):
        feeds_df = make_table_df(spark, "station_feeds", fetches[:num_fetches])
        report = loads.load_station_feeds(feeds_df, table, warehouse.rejected_feeds())
        assert (report.loaded, table.read().count()) == (
            {date(2026, 3, 1): expected_count},
            expected_count,
        )


def test_loads_plain_files_from_landing_directory(spark, tmp_path):
    csv_bytes = csv_text([make_trip()]).encode()
    files = {
        "trip_csv_files/202601/export/trips 100%.csv": csv_bytes,
        "trip_csv_files/202601/__MACOSX/._trips.csv": b"\x05\x16",
        "trip_csv_files/202601/notes.txt": b"no trips",
        "trip_archives/202602-trips.csv.zip": make_zip(
            {"folder/packed.csv": csv_bytes}
        ),
        "station_feeds/north/first.json": feed_json(
            [make_listing("N")], indent=2
        ).encode(),
        "station_feeds/south/first.json": feed_json([make_listing("S")]).encode(),
    }
    for path, content in files.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content)
        os.utime(tmp_path / path, (0, to_utc_datetime("2026-03-01 23:59").timestamp()))

    landing_dir = str(tmp_path)
    lineage_columns = ("_source_file", "_batch_month")
    csv_rows = collect_sorted_values(
        queries.load_trip_csv_files(spark, landing_dir), *lineage_columns
    )
    archive_rows = collect_sorted_values(
        queries.load_trip_archives(spark, landing_dir), *lineage_columns
    )
    stations = collect_sorted_values(
        queries.load_station_feeds(spark, landing_dir), "short_name", "_snapshot_date"
    )
    assert csv_rows == [("trips 100%.csv", month("2026-01"))]
    assert archive_rows == [("packed.csv", month("2026-02"))]
    assert stations == [("N", date(2026, 3, 1)), ("S", date(2026, 3, 1))]


@given(st.text('a,"\r\n\ufeff', max_size=40), st.integers(1, 45))
def test_csv_chunking_preserves_records_for_any_chunk_size(text, chunk_bytes):
    def split_records(content):
        return re.findall(RECORD_PATTERN, content.removeprefix("\ufeff"))

    actual = split_records(text)[:1]
    for record_offset, chunk in iter_csv_chunks(io.BytesIO(text.encode()), chunk_bytes):
        assert (record_offset, split_records(chunk)[:1]) == (
            len(actual[1:]),
            actual[:1],
        )
        actual += split_records(chunk)[1:]
    assert actual == split_records(text)


@pytest.mark.parametrize(
    ("piece_bytes", "streamed"), [(1, "file"), (333, ""), (1 << 22, "file")]
)
def test_loaders_parse_unescaped_quotes_and_multiline_fields_consistently(
    spark, tmp_path, piece_bytes, streamed
):
    rides = [make_trip(str(i), end_station_name="two\nlines") for i in range(20)]
    text = csv_text([make_trip("BARE"), *rides, make_trip(end_lat="?")]).replace(
        "BARE", 'Pier 5" dock'
    )
    (tmp_path / "trip_csv_files" / "202601").mkdir(parents=True)
    (tmp_path / "trip_csv_files" / "202601" / "a.csv").write_bytes(text.encode())
    spark.conf.set(STREAMED_SCHEMES_SETTING, streamed)
    try:
        landed_files_df = filter_trip_files(
            read_landed(spark, str(tmp_path), "trip_csv_files")
        )
    finally:
        spark.conf.unset(STREAMED_SCHEMES_SETTING)
    inline_files_df = filter_trip_files(
        make_table_df(
            spark, "trip_csv_files", [make_landed_file(1, "202601/a.csv", text)]
        )
    )
    archives_df = make_table_df(
        spark,
        "trip_archives",
        [make_archive_download(1, "202601-a.zip", make_zip({"a.csv": text}))],
    )

    expected = collect_rows(read_trip_records(inline_files_df).drop("file_path"))
    assert [row["record_number"] for row in expected if row["is_faulty"]] == [22]
    assert collect_sorted_values(landed_files_df, "csv_text") == [
        None if streamed else text
    ]
    for reader, source_df in (
        (read_trip_records, landed_files_df),
        (read_archived_records, archives_df),
    ):
        assert_same_rows(
            collect_rows(reader(source_df, piece_bytes).drop("file_path")), expected
        )


def test_parses_escaped_keys_and_integers_in_float_notation(spark):
    stations_json = r'[{"region\u005Fid": 71, "capacity": 20.0}, {"capacity": 2e1}, {"capacity": null}]'
    [parsed] = parsed_feeds(spark, feed_json_with_stations(stations_json))
    actual = [
        (station["region_id"], station["capacity"]) for station in parsed["stations"]
    ]
    assert actual == [("71", 20), (None, 20), (None, None)]


def test_accepts_lossless_type_coercions(spark):
    stations_json = '[{"capacity": "20", "is_charging": 1, "lat": "40.5"}]'
    [station] = parsed_feeds(spark, feed_json_with_stations(stations_json))[0][
        "stations"
    ]
    assert (station["capacity"], station["is_charging"], station["lat"]) == (
        20,
        True,
        40.5,
    )


def test_only_delivery_prefix_is_allowed_before_month_directory(spark, tmp_path):
    for prefix in ("delivery=7", "monday", "000001/x", "260305x"):
        (month_dir := tmp_path / "trip_csv_files" / prefix / "202601").mkdir(
            parents=True
        )
        (month_dir / "a.csv").write_text(csv_text([make_trip(prefix)]))
    table = Warehouse(spark, str(tmp_path)).raw_table("raw_trips")
    report = loads.load_trip_csv_files(
        read_landed(spark, str(tmp_path), "trip_csv_files"), table
    )
    assert (collect_sorted_values(table.read(), "ride_id"), report.ignored_files) == (
        ["delivery=7"],
        3,
    )


def test_empty_month_is_reported_and_preserves_existing_rows(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path)).raw_table("raw_trips")
    for rides in ([make_trip()], []):
        files_df = make_table_df(
            spark,
            "trip_csv_files",
            [make_landed_file(1, "202601/a.csv", csv_text(rides))],
        )
        report = loads.load_trip_csv_files(files_df, table)
        assert (report.loaded, table.read().count()) == (
            {month("2026-01"): len(rides)},
            1,
        )
