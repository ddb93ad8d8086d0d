"""Generate deliberately corrupted test data for a small synthetic bike-share network.

Values are sampled from short lists so that ties, duplicates and boundary cases are common.
"""

import csv
from datetime import timedelta
from math import inf, nan
from random import Random

from tests.support import samples
from tests.support.samples import (
    to_datetime,
    csv_text,
    make_archive_download,
    make_landed_file,
    to_utc_datetime,
    make_zip,
)
from tripmart import schemas

STATION_IDS = [
    *"1.10 1.1 2.2 3.30 4.04 5.05 6.06 7.07".split(),
    "HB 1 ",
    "",
    "\U0001f6b2",
]
RARE_IDS = ["2.20", "3.3", "8.8", "1.1\n", "١.١", "Ａ", None]
NAMES = ["Elm St", 'The "Yard", north', "Café\tCorner", " two\nlines ", None]
BATCHES = ["2025-10", "2025-11", "2025-12", "2026-02", "2026-03"]
TIMESTAMPS = [
    "2024-12-31 23:30",
    "2025-10-31 19:30",
    "2025-10-31 23:30",
    "2025-11-02 00:45",
    "2025-11-02 01:30",
    "2026-02-26 18:30",
    "2026-02-27 11:00",
    "2026-02-28 18:30",
    "2026-03-01 18:30",
    "2026-03-02 07:00",
    "2026-03-07 23:15",
    "2026-03-08 01:45",
]
DURATIONS_SECONDS = [
    60,
    300,
    300,
    900,
    900,
    1800,
    1.5,
    0,
    -0.4,
    -1800,
    -3600,
    86_400,
    86_401,
    200_000,
]
SNAPSHOT_DAYS = ["2026-02-26", "2026-02-27", "2026-03-01", "2026-03-02", "2026-03-08"]


def generate_tables(seed):
    rng = Random(seed)
    trips = [generate_trip(rng, rng.choice(BATCHES)) for _ in range(900)]
    return {
        "raw_trips": _with_duplicates(rng, trips),
        "raw_stations": [
            row for day in SNAPSHOT_DAYS for row in generate_listings(rng, day)
        ],
        "stored_station_versions": _with_duplicates(
            rng, _generate_station_versions(rng)
        ),
        "trip_csv_files": _generate_csv_files(rng),
        "trip_archives": _generate_archives(rng),
        "station_feeds": _generate_feeds(rng),
    }


def generate_trip(rng, batch):
    def maybe_corrupt(value, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.08 else value

    def random_station_id():
        return maybe_corrupt(rng.choice(STATION_IDS), None, None, None, *RARE_IDS)

    def random_coordinate(base):
        return maybe_corrupt(
            round(base + 0.002 * rng.randrange(6), 3), None, 0.0, nan, inf, 95.0
        )

    start = to_datetime(rng.choice(TIMESTAMPS)) + timedelta(
        minutes=15 * rng.randrange(4)
    )
    return samples.make_trip(
        maybe_corrupt(
            f"ride-{rng.randrange(1200)}", None, "", "RIDE-1", "ride-1 ", "ride-1"
        ),
        batch,
        random_station_id(),
        random_station_id(),
        rideable_type=maybe_corrupt(
            rng.choice(["classic_bike", "electric_bike"]), None, "Classic", ""
        ),
        started_at=maybe_corrupt(start, None, start + timedelta(microseconds=900_001)),
        ended_at=maybe_corrupt(
            start + timedelta(seconds=rng.choice(DURATIONS_SECONDS)), None
        ),
        start_station_name=rng.choice(NAMES),
        end_station_name=rng.choice(NAMES),
        start_lat=random_coordinate(40.75),
        start_lng=random_coordinate(-73.99),
        end_lat=random_coordinate(40.75),
        end_lng=random_coordinate(-73.99),
        member_casual=maybe_corrupt(rng.choice(["member", "casual"]), None, "member "),
        _source_file=rng.choice(["trips_9.csv", "trips_10.csv"]),
    )


def generate_listings(rng, day):
    override_choices = [
        {"name": None},
        {"station_id": None},
        {"station_id": "renumbered"},
        {"region_id": None},
        {"capacity": None},
        {"capacity": 0},
        {"capacity": -1},
        {"capacity": 35},
        {"is_charging": None},
        {"lat": nan},
        {"lon": None},
    ]
    rows = []
    for i, station in enumerate(
        [*STATION_IDS[2:], "1.10", "8.80", "never ridden", None]
    ):
        defaults = {
            "lat": 40.75 + 0.003 * (i % 4),
            "lon": -73.99 + 0.004 * (i % 2),
            "region_id": str(i % 2),
            "is_charging": i % 5 == 1,
        }
        for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 2])):
            overrides = rng.choice(override_choices) if rng.random() < 0.3 else {}
            rows.append(samples.make_listing(station, day, **defaults | overrides))
    return rows


def generate_csv_safe_trips(rng, batch, count):
    """Generate trips with NaN and infinity replaced by None, as trip CSVs do not allow them."""
    rows = [generate_trip(rng, batch) for _ in range(count)]
    return [
        {k: None if str(v) in ("nan", "inf") else v for k, v in row.items()}
        for row in rows
    ]


def _with_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 8)


def _generate_station_versions(rng):
    bounds = [
        to_utc_datetime("2026-01-01 06:00"),
        to_utc_datetime("2026-01-01 06:00:00.5"),
        to_utc_datetime("2026-01-09"),
    ]
    source_columns = (
        "short_name station_id name region_id capacity is_charging lat lon".split()
    )
    return [
        dict(
            zip(schemas.STATION_STATE.names, map(row.get, source_columns), strict=True)
        )
        | {
            "_snapshot_date": row["_snapshot_date"],
            "valid_from": rng.choice(bounds),
            "valid_to": rng.choice(bounds + 3 * [to_utc_datetime("9999-12-31")]),
        }
        for day in ("2026-01-01", "2026-01-05", "2026-01-09")
        for row in generate_listings(rng, day)
    ]


def _generate_csv_files(rng):
    def make_csv(batch, **csv_options):
        return csv_text(generate_csv_safe_trips(rng, batch, 40), **csv_options)

    shuffled_header = ["note", *rng.sample(schemas.TRIP_RECORD.names, 13)]
    invalid_trip = samples.make_trip(started_at="2026-02-30 10:00:00", end_lng="n/a")
    malformed_csv = csv_text([invalid_trip]) + "too,short\n"
    files = [
        ("202511/a.csv", malformed_csv, "2026-06-01"),
        ("202511/a.csv", make_csv("2025-11"), "2026-06-01"),
        (
            "202511/more/_b 100%.csv",
            "\ufeff" + make_csv("2025-11", header=shuffled_header),
            "2026-06-03",
        ),
        ("202511/__MACOSX/._a.csv", "\x05\x16", "2026-06-01"),
        ("202511/notes.CSV", "not trips", "2026-06-01"),
        ("202512/a.csv", make_csv("2025-12"), "2026-06-01"),
        ("202512/b.csv", malformed_csv, "2026-06-04"),
        (
            "202512/c.csv",
            make_csv("2025-12", header=shuffled_header[:-2]),
            "2026-06-02",
        ),
        (
            "202603/a.csv",
            "\n" + make_csv("2026-03", quoting=csv.QUOTE_ALL) + "\r\n\n",
            "2026-06-05",
        ),
        ("202603/a.csv", malformed_csv, "2026-06-02"),
        ("202604/empty.csv", csv_text([]), "2026-06-02"),
        ("202613/a.csv", make_csv("2026-03"), "2026-06-02"),
    ]
    return [make_landed_file(file_id, *file) for file_id, file in enumerate(files)]


def _generate_archives(rng):
    def make_csv(batch):
        return csv_text(generate_csv_safe_trips(rng, batch, 60))

    nested_zip = make_zip(
        {"b.csv": make_csv("2026-04"), "deeper.zip": make_zip({"c.csv": "never read"})}
    )
    april_files = {
        "x/a.csv": make_csv("2026-04"),
        "in.zip": nested_zip,
        "__MACOSX/._in.zip": "junk",
        "n.txt": "",
    }
    archives = [
        ("202604-trips.zip", make_zip(april_files)[:200], "2026-06-01"),
        ("202604-trips.zip", make_zip(april_files), "2026-06-02"),
        (
            "202605-trips.csv.zip",
            make_zip({"a.csv": make_csv("2026-05"), "b.csv": csv_text([])}),
        ),
        (
            "202606-trips.zip",
            make_zip({"a.csv": make_csv("2026-06").encode("latin-1", "replace")}),
        ),
        ("202606-more.zip", make_zip({"a.csv": make_csv("2026-06")})),
        ("202607-trips.zip", make_zip({"a.csv": make_csv("2026-07")})),
        ("other-202607.zip", b"not an archive"),
    ]
    return [
        make_archive_download(archive_id, *archive)
        for archive_id, archive in enumerate(archives)
    ]


def _generate_feeds(rng):
    documents = []
    for day in ("2026-03-08", "2026-03-09", "2026-03-10", "2026-03-12", "2026-03-13"):
        for time, area in [("00:00", 0), ("06:00", 1), ("06:00", 1), ("23:59", 0)]:
            area_listings = [
                row | {"region_id": 7} if row["region_id"] == "1" else row
                for row in generate_listings(rng, day)
                if len(row["short_name"] or "") % 2 == area and row["lat"] is not nan
            ]
            valid_payload = samples.feed_json(
                [] if day == "2026-03-10" else area_listings, indent=area or None
            )
            invalid_payload = rng.choice(
                [valid_payload[:-9], "<html>Try again</html>", '{"data": {}}']
            )
            payload = invalid_payload if rng.random() < 0.2 else valid_payload
            documents.append((f"{day} {time}", payload, str(area)))
    return [
        samples.make_feed_fetch(fetch_id, *document)
        for fetch_id, document in enumerate(documents)
    ]
