"""Brute-force Python reference implementations of the queries that SQL cannot express.

Each function named after a query takes the data folder and returns that query's expected rows.
"""

import csv
import heapq
import io
import json
import math
import re
import zipfile
from collections import Counter, defaultdict
from datetime import UTC, date, datetime, timedelta

from tests.support.compare import sql_rows
from tests.support.plain_warehouse import (
    INPUTS,
    ReferenceWarehouse,
    comparison_key,
    model_and_downstream,
    filter_valid_rows,
    without_quarantined,
)
from tests.support.samples import exported_rows, make_trip
from tripmart import schemas

_TRIP_COLUMNS = schemas.TRIP_RECORD.names
_ROUTE = ("start_station_id", "end_station_id")
_RAW_TABLES = ("raw_trips", "raw_stations")


def load_trip_csv_files(folder):
    return _accepted_trips(_landed_files(folder))


def trip_csv_faults(folder):
    columns = ("file_path", "record_number", "column_name", "fault", "bad_text")
    return [
        dict(zip(columns, (path, *fault), strict=True))
        for _, path, text in _landed_files(folder)
        for fault in _parse_csv(text)[1]
    ]


def load_trip_archives(folder):
    archives = _unpacked_archives(folder)
    return _accepted_trips(
        [(month, *file) for month, _, files in archives for file in files]
    )


def trip_archive_audit(folder):
    download_counts = Counter(
        row["archive_name"] for row in exported_rows(folder, "trip_archives")
    )
    rows = []
    for month, name, files in _unpacked_archives(folder):
        parsed = [_parse_csv(text) for _, text in files]
        record_count = sum(len(records) for records, _ in parsed)
        fault_count = sum(
            len({record_number for record_number, *_ in faults}) for _, faults in parsed
        )
        rows.append(
            (
                month,
                name,
                download_counts[name],
                record_count,
                fault_count,
                fault_count > 0,
            )
        )
    columns = (
        "_batch_month archive_name downloads_cnt records_cnt faults_cnt blocks_month"
    )
    return _to_dicts(rows, columns)


def load_station_feeds(folder, has_landed=bool):
    return [
        {name: station.get(name) for name in schemas.STATION_LISTING.names}
        | {
            "region_id": (
                None if station.get("region_id") is None else str(station["region_id"])
            ),
            "_feed_last_updated": datetime.fromtimestamp(row["updated"], UTC),
            "_snapshot_date": row["day"],
        }
        for row in _read_feeds(folder, has_landed)[0]
        for station in row["stations"]
    ]


def station_feed_coverage(folder):
    documents, rejected_counts = _read_feeds(folder)
    station_counts = {
        (row["feed_area"], row["day"]): len(row["stations"]) for row in documents
    }
    all_fetches = exported_rows(folder, "station_feeds")
    fetch_counts = Counter(
        (row["feed_area"], row["fetched_at"].date()) for row in all_fetches
    )
    last_day = max((day for _, day in fetch_counts), default=None)
    rows = []
    for area, day in dict(sorted(fetch_counts, reverse=True)).items():
        last_listed_count = 0
        while day <= last_day:
            station_count = station_counts.get((area, day))
            missing_status = "unreadable" if fetch_counts[area, day] else "not_fetched"
            status = {None: missing_status, 0: "empty"}.get(station_count, "listed")
            last_listed_count = station_count or last_listed_count
            rows.append(
                (
                    area,
                    day,
                    fetch_counts[area, day],
                    rejected_counts[area, day],
                    status,
                    last_listed_count,
                )
            )
            day += timedelta(days=1)
    return _to_dicts(
        rows, "feed_area _snapshot_date fetches_cnt rejected_cnt status last_listed_cnt"
    )


def stream_trip_files(folder):
    return sql_rows("fct_trips", raw_trips=load_trip_csv_files(folder))


def stream_station_feeds(folder):
    return sql_rows("snp_stations", raw_stations=load_station_feeds(folder))


def daily_stations_job(folder, has_landed=bool):
    existing_rows = exported_rows(folder, "raw_stations")
    last_day = max((row["_snapshot_date"] for row in existing_rows), default=date.min)
    fetched_rows = load_station_feeds(folder, has_landed)
    new_rows = [row for row in fetched_rows if row["_snapshot_date"] > last_day]
    return sql_rows(
        "dim_stations_history", folder, raw_stations=existing_rows + new_rows
    )


def station_day_rerun(folder):
    def latest_day_first(row):
        return -row["day"].toordinal(), row["fetched_at"], row["fetch_id"]

    first_fetch = min(_parse_feeds(folder)[0], key=latest_day_first, default=None)
    initial_rows = daily_stations_job(
        folder, lambda row: row["day"] < first_fetch["day"] or row == first_fetch
    )
    # Compare rows by repr so that NaN values are treated as equal.
    before, after = (
        {repr(row): row for row in rows}
        for rows in (initial_rows, daily_stations_job(folder))
    )
    removed = [
        {"side": "before", **before[key]} for key in before.keys() - after.keys()
    ]
    return removed + [
        {"side": "after", **after[key]} for key in after.keys() - before.keys()
    ]


def build_gated_by_checks(folder):
    delivered_tables = {name: exported_rows(folder, name) for name in _RAW_TABLES}
    clean_tables = {
        name: without_quarantined(name, rows) for name, rows in delivered_tables.items()
    }
    rows = [
        (run_name, model, *outcome)
        for run_name, raw in {
            "as_delivered": delivered_tables,
            "quarantined": clean_tables,
        }.items()
        for model, outcome in ReferenceWarehouse(**raw).run_gated(INPUTS).items()
    ]
    return _to_dicts(rows, "run_name model_name status failed_checks_cnt")


def scheduled_runs_gated(folder):
    raw = {
        name: filter_valid_rows(name, exported_rows(folder, name))
        for name in _RAW_TABLES
    }
    last_day = max(
        (row["_snapshot_date"] for row in raw["raw_stations"]), default=date.min
    )
    new_listings = [
        row for row in load_station_feeds(folder) if row["_snapshot_date"] > last_day
    ]
    due_months = [
        (last + timedelta(days=31)).replace(day=1)
        for last in _batch_months(raw["raw_trips"])[-1:]
    ]
    new_trips = [
        row for row in load_trip_archives(folder) if row["_batch_month"] in due_months
    ]

    warehouse, rows = ReferenceWarehouse(**raw), []
    jobs = [
        (1, "raw_stations", new_listings, model_and_downstream("stg_stations")),
        (3, "raw_trips", new_trips, INPUTS),
    ]
    for first_run, name, batch, models in jobs:
        for run_number, new_rows in enumerate(
            [batch, filter_valid_rows(name, batch)] if batch else [], first_run
        ):
            warehouse.load(name, raw[name] + new_rows)
            for model, outcome in warehouse.run_gated(models).items():
                rows.append((run_number, model, *outcome, warehouse.stored_rows(model)))
    return _to_dicts(rows, "run_number model_name status failed_checks_cnt rows_cnt")


def trial_build_diff(folder):
    primary_keys = {
        **dict.fromkeys(
            ("trips_deduplicated", "trips_enriched", "fct_trips"), "ride_id"
        ),
        **dict.fromkeys(("stations_from_trips", "dim_stations"), "station_id"),
        **dict.fromkeys(
            ("fct_station_daily", "rpt_station_daily"), "station_id date_day"
        ),
        "dim_stations_history": "station_id valid_from",
        "rpt_trips_hourly": "date_day hour_of_day rider_type rideable_type",
    }
    raw = {name: exported_rows(folder, name) for name in _RAW_TABLES}
    production = ReferenceWarehouse(**raw)
    trial = ReferenceWarehouse(**raw)
    rows = []
    for model in model_and_downstream("trips_deduplicated"):
        trial.rebuild(model, "latest_copies" if model == "trips_deduplicated" else None)
    for model, key in primary_keys.items():
        old, new = (
            {
                comparison_key(row, key.split()): comparison_key(row, row)
                for row in warehouse.rows(model)
            }
            for warehouse in (production, trial)
        )
        match_counts = Counter(
            old[row_key] == new[row_key] for row_key in old.keys() & new.keys()
        )
        diff_counts = (
            len(new.keys() - old),
            len(old.keys() - new),
            match_counts[False],
            match_counts[True],
        )
        failed_checks = trial.failing_checks(model)
        rows.append(
            (
                model,
                *diff_counts,
                len(failed_checks),
                len(failed_checks - production.failing_checks(model)),
            )
        )
    return _to_dicts(
        rows,
        "model_name added_cnt removed_cnt changed_cnt unchanged_cnt"
        " failed_checks_cnt newly_failed_checks_cnt",
    )


def reload_months_full_refresh(folder):
    reissued = load_trip_csv_files(folder)
    months = _batch_months(reissued)
    unaffected = [
        row
        for row in exported_rows(folder, "raw_trips")
        if row["_batch_month"] not in months
    ]
    return sql_rows("fct_trips", raw_trips=unaffected + reissued)


def reissued_months_diff(folder):
    reissued = load_trip_csv_files(folder)
    months = _batch_months(reissued)

    def index_rides(rows):
        rows = [
            row
            for row in rows
            if row["ride_id"] is not None and row["_batch_month"] in months
        ]
        deduplicated = _latest_per_key(
            rows, ["_batch_month", "ride_id"], ["_source_file", *_TRIP_COLUMNS]
        )
        return {(row["_batch_month"], row["ride_id"]): row for row in deduplicated}

    old = index_rides(exported_rows(folder, "raw_trips"))
    new = index_rides(reissued)
    changes = [(*key, "added", None) for key in new.keys() - old.keys()]
    changes += [(*key, "removed", None) for key in old.keys() - new.keys()]
    for key in old.keys() & new.keys():
        if changed_columns := [
            name for name in _TRIP_COLUMNS if old[key][name] != new[key][name]
        ]:
            changes.append((*key, "changed", ",".join(changed_columns)))
    return _to_dicts(changes, "_batch_month ride_id change_type changed_columns")


def trips_deduplicated_incremental(folder):
    raw = exported_rows(folder, "raw_trips")
    return _run_incrementally("trips_deduplicated", raw, _batch_months(raw))


def fct_trips_incremental(folder):
    raw = exported_rows(folder, "raw_trips")
    return _run_incrementally("fct_trips", raw, _batch_months(raw)[-3:])


def incremental_drift(folder):
    full_refresh = {
        row["ride_id"]: row for row in sql_rows("trips_deduplicated", folder)
    }
    compared_columns = ("_batch_month", *_ROUTE)
    drifted_rows = []
    for row in trips_deduplicated_incremental(folder):
        month, *station_ids = map(row.get, compared_columns)
        expected = [full_refresh[row["ride_id"]][name] for name in compared_columns]
        if [month, *station_ids] != expected:
            drift_type = "station_id" if month == expected[0] else "stale_copy"
            drifted_rows.append(
                (row["ride_id"], month, drift_type, *station_ids, *expected)
            )
    return _to_dicts(
        drifted_rows,
        "ride_id _batch_month drift start_station_id end_station_id"
        " full_batch_month full_start_station_id full_end_station_id",
    )


def monthly_trips_job(folder):
    raw = exported_rows(folder, "raw_trips")
    published = load_trip_archives(folder)
    run_months = _batch_months(raw)[-1:]
    while run_months and (
        month := (run_months[-1] + timedelta(days=31)).replace(day=1)
    ) in _batch_months(published):
        raw += [row for row in published if row["_batch_month"] == month]
        run_months.append(month)

    calendar = {row["date_day"]: row for row in sql_rows("dim_date", folder)}
    groups = defaultdict(list)
    for row in _run_incrementally("fct_trips", raw, run_months):
        if row["started_date_local"] in calendar:
            grain = (
                "started_date_local",
                "started_hour_local",
                "rider_type",
                "rideable_type",
            )
            groups[tuple(row[name] for name in grain)].append(row)
    report = []
    for key, rides in groups.items():
        date_columns = ("month_start_date", "day_name", "day_of_week", "is_weekend")
        date_values = map(calendar[key[0]].get, date_columns)
        minutes = [
            ride["duration_minutes"] for ride in rides if ride["is_over_24h"] is False
        ]
        round_trip_count = sum(ride["is_round_trip"] for ride in rides)
        report.append(
            (
                *key,
                *date_values,
                len(rides),
                len(minutes),
                math.fsum(minutes),
                round_trip_count,
            )
        )
    return _to_dicts(report, " ".join(schemas.RPT_TRIPS_HOURLY.names))


def bike_drift_distribution(folder):
    routes = [tuple(row.values()) for row in sql_rows("route_counts", folder)]
    departures = {station: 0 for route in routes for station in route[:2]}
    for origin, _, trip_count in routes:
        departures[origin] += trip_count
    shares = {station: 1 / len(departures) for station in departures}
    for _ in range(20):
        teleport_mass = sum(
            shares[station] * (0.15 if departures[station] else 1) for station in shares
        )
        next_shares = {station: teleport_mass / len(shares) for station in shares}
        for origin, destination, trip_count in routes:
            next_shares[destination] += (
                0.85 * shares[origin] * trip_count / departures[origin]
            )
        shares = next_shares
    rows = [(station, shares[station], departures[station]) for station in shares]
    return _to_dicts(rows, "station_id bike_share departures_cnt")


def ride_time_to_charging(folder):
    route_durations = defaultdict(list)
    incoming_edges = defaultdict(list)
    for row in sql_rows("fct_trips", folder):
        start, end = map(row.get, _ROUTE)
        if (
            None not in (start, end)
            and start != end
            and 0 < (row["duration_minutes"] or 0) <= 1440
        ):
            route_durations[start, end].append(round(row["duration_minutes"] * 60))
    for (start, end), seconds in route_durations.items():
        if len(seconds) >= 3:
            incoming_edges[end].append(
                (start, sorted(seconds)[(len(seconds) - 1) // 2])
            )

    stations = {
        row["station_id"]: row["is_charging"]
        for row in sql_rows("dim_stations", folder)
    }
    queue = sorted(
        (0, 0, station, station) for station in stations if stations[station]
    )
    shortest_paths = {}
    while queue:
        seconds, hops, charger, station = heapq.heappop(queue)
        if station not in shortest_paths:
            shortest_paths[station] = (charger, seconds, hops)
            for start, weight in incoming_edges[station]:
                heapq.heappush(queue, (seconds + weight, hops + 1, charger, start))
    rows = [
        (station, *shortest_paths.get(station, (None, None, None)))
        for station in stations
    ]
    return _to_dicts(rows, "station_id charger_station_id ride_seconds links_cnt")


def rebalancing_moves(folder):
    positions = active_station_positions(folder)
    pairs = sorted(
        (distance_m(positions[a], positions[b]), a, b)
        for a in positions
        for b in positions
    )
    weekly_net_flow = defaultdict(Counter)
    for row in sql_rows("fct_station_daily", folder):
        week_start = row["date_day"] - timedelta(days=row["date_day"].weekday())
        weekly_net_flow[week_start][row["station_id"]] += row["net_flow"]
    moves = []
    for week_start, balance in weekly_net_flow.items():
        for distance, origin, destination in pairs:
            bike_count = min(balance[origin], -balance[destination])
            if distance <= 1000 and bike_count > 0:
                balance[origin] -= bike_count
                balance[destination] += bike_count
                moves.append((week_start, origin, destination, bike_count, distance))
    return _to_dicts(
        moves, "week_start_date from_station_id to_station_id bikes_cnt distance_m"
    )


def active_station_positions(folder):
    """Return the (lat, lng) of each current station with docks and valid coordinates."""
    return {
        row["station_id"]: (row["station_lat"], row["station_lng"])
        for row in sql_rows("stations_current", folder)
        if (row["capacity"] or 0) > 0
        and None not in (row["station_lat"], row["station_lng"])
        and abs(row["station_lat"]) <= 90
        and abs(row["station_lng"]) <= 180
    }


def distance_m(origin, destination):
    """Return the great-circle distance to the nearest metre, computed from the chord length."""

    def to_unit_vector(lat, lng):
        lat, lng = math.radians(lat), math.radians(lng)
        return (
            math.cos(lat) * math.cos(lng),
            math.cos(lat) * math.sin(lng),
            math.sin(lat),
        )

    chord = math.dist(to_unit_vector(*origin), to_unit_vector(*destination))
    return math.floor(2 * 6_371_008.8 * math.asin(min(chord / 2, 1)) + 0.5)


def _run_incrementally(model, raw, run_months):
    """Return the model's rows after one incremental run up to each month in `run_months`."""
    stored_rows = []
    for run_month in run_months:
        watermark = max(_batch_months(stored_rows), default=date.min)
        batch_rows = [
            row for row in raw if watermark <= row["_batch_month"] <= run_month
        ]
        # Rows with a null ride id supply known station ids to the model but are not stored.
        stored_ids = {row[column] for row in stored_rows for column in _ROUTE}
        placeholder_trips = [
            make_trip(None, start=station, end=station) for station in stored_ids
        ]
        older_rows = [row for row in stored_rows if row["_batch_month"] < watermark]
        stored_rows = older_rows + sql_rows(
            model, raw_trips=batch_rows + placeholder_trips
        )
    return stored_rows


def _landed_files(folder):
    files = exported_rows(folder, "trip_csv_files")
    return [
        (month, row["file_path"], row["csv_text"])
        for row in _latest_per_key(files, ["file_path"], ["landed_at", "file_id"])
        if (month := _parse_month(row["file_path"], "/"))
        and row["file_path"].endswith(".csv")
        and "__MACOSX" not in row["file_path"].split("/")
    ]


def _unpacked_archives(folder):
    def extract_csv_files(content, depth):
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            for name in archive.namelist():
                if "__MACOSX" in name.split("/")[:-1]:
                    continue
                if name.endswith(".csv"):
                    yield name, archive.read(name).decode()
                elif name.endswith(".zip") and depth == 0:
                    yield from extract_csv_files(archive.read(name), 1)

    archives = exported_rows(folder, "trip_archives")
    for row in _latest_per_key(
        archives, ["archive_name"], ["fetched_at", "archive_id"]
    ):
        if month := _parse_month(row["archive_name"], "-"):
            files = []
            try:
                files.extend(extract_csv_files(row["zip_bytes"], 0))
            except (zipfile.BadZipFile, UnicodeDecodeError):
                files.append(("damaged", ""))
            yield month, row["archive_name"], files


def _read_feeds(folder, has_landed=bool):
    """Return the latest valid landed document and the rejected fetch count per area and day."""
    documents, rejected_counts = _parse_feeds(folder)
    landed = list(filter(has_landed, documents))
    return (
        _latest_per_key(landed, ["feed_area", "day"], ["fetched_at", "fetch_id"]),
        rejected_counts,
    )


def _parse_feeds(folder):
    documents, rejected_counts = [], Counter()
    for row in exported_rows(folder, "station_feeds"):
        row["day"] = row["fetched_at"].date()
        try:
            feed = json.loads(row["feed_json"])
            row |= {
                "stations": feed["data"]["stations"],
                "updated": feed["last_updated"],
            }
            documents.append(row)
        except (ValueError, KeyError):
            rejected_counts[row["feed_area"], row["day"]] += 1
    return documents, rejected_counts


def _accepted_trips(files):
    parsed = [(month, path, *_parse_csv(text)) for month, path, text in files]
    rejected_months = {month for month, _, _, faults in parsed if faults}
    return [
        record | {"_source_file": path.split("/")[-1], "_batch_month": month}
        for month, path, records, _ in parsed
        if month not in rejected_months
        for record in records
    ]


def _parse_csv(text):
    lines = csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
    header, *body = [line for line in lines if line] or [[]]
    if missing_columns := [name for name in _TRIP_COLUMNS if name not in header]:
        return [], [(0, name, "missing_column", None) for name in missing_columns]
    parsers = {"string": str, "double": float, "timestamp_ntz": datetime.fromisoformat}
    records, faults = [], []
    for record_number, fields in enumerate(body, start=1):
        records.append({})
        if len(fields) != len(header):
            faults.append((record_number, None, "field_count", None))
            continue
        for column in schemas.TRIP_RECORD:
            field = fields[header.index(column.name)]
            try:
                parse = parsers[column.dataType.typeName()]
                records[-1][column.name] = parse(field) if field else None
            except ValueError:
                faults.append((record_number, column.name, "bad_value", field))
    return records, faults


def _latest_per_key(rows, key, order):
    def sort_key(row):
        values = (row[name] for name in order)
        return [(0,) if v is None else (2,) if v != v else (1, v) for v in values]

    return list(
        {tuple(map(row.get, key)): row for row in sorted(rows, key=sort_key)}.values()
    )


def _parse_month(name, separator):
    match = re.match(rf"(\d{{4}})(0[1-9]|1[0-2]){separator}", name)
    return match and date(int(match[1]), int(match[2]), 1)


def _batch_months(rows):
    return sorted({row["_batch_month"] for row in rows})


def _to_dicts(rows, columns):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]
