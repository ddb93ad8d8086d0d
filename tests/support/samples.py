"""Builders for small test inputs. All rides, stations and files in the tests are synthetic."""

import csv
import io
import json
import zipfile
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmart import schemas
from tripmart.operators.literals import create_literal_df
from tripmart.sources.exports import EXPORT_SCHEMAS


def to_datetime(value):
    return datetime.fromisoformat(value) if isinstance(value, str) else value


def to_utc_datetime(value):
    return to_datetime(value).replace(tzinfo=UTC)


def month(year_month):
    return date.fromisoformat(f"{year_month}-01")


def make_trip(
    ride_id="r",
    batch="2026-01",
    start="1.01",
    end="2.02",
    at=None,
    until=None,
    **overrides,
):
    """Build a raw trip row with valid defaults, then apply `overrides`."""
    return {
        "ride_id": ride_id,
        "rideable_type": "classic_bike",
        "started_at": to_datetime(at or f"{batch}-10 08:00"),
        "ended_at": to_datetime(until or f"{batch}-10 08:15"),
        "start_station_name": f"Station {start}",
        "start_station_id": start,
        "end_station_name": f"Station {end}",
        "end_station_id": end,
        "start_lat": 40.75,
        "start_lng": -73.99,
        "end_lat": 40.76,
        "end_lng": -73.98,
        "member_casual": "member",
        "_source_file": "trips_1.csv",
        "_batch_month": month(batch),
        "_loaded_at": to_utc_datetime("2026-06-01"),
    } | overrides


def make_listing(short_name="1.01", day="2026-03-01", **overrides):
    """Build a raw station row with valid defaults, then apply `overrides`."""
    return {
        "station_id": f"feed-{short_name}",
        "short_name": short_name,
        "name": f"Station {short_name}",
        "lat": 40.75,
        "lon": -73.99,
        "region_id": "70",
        "capacity": 20,
        "is_charging": False,
        "_feed_last_updated": to_utc_datetime(f"{day} 05:59"),
        "_snapshot_date": date.fromisoformat(day),
        "_loaded_at": to_utc_datetime(f"{day} 06:00"),
    } | overrides


def csv_text(trips, header=tuple(schemas.TRIP_RECORD.names), **dialect):
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, header, extrasaction="ignore", **dialect)
    writer.writeheader()
    writer.writerows(trips)
    return buffer.getvalue()


def make_zip(members, compression=zipfile.ZIP_DEFLATED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def feed_json(listings, **json_options):
    stations = [
        {name: row[name] for name in schemas.STATION_LISTING.names} for row in listings
    ]
    return json.dumps(
        {"last_updated": 1_772_000_000, "data": {"stations": stations}}, **json_options
    )


def make_landed_file(file_id, path, text, at="2026-06-01"):
    return {
        "file_id": file_id,
        "file_path": path,
        "landed_at": to_utc_datetime(at),
        "csv_text": text,
    }


def make_archive_download(archive_id, name, content, at="2026-06-01"):
    return {
        "archive_id": archive_id,
        "archive_name": name,
        "fetched_at": to_utc_datetime(at),
        "zip_bytes": content,
    }


def make_feed_fetch(fetch_id, at, payload, area="north"):
    return {
        "fetch_id": fetch_id,
        "feed_area": area,
        "fetched_at": to_utc_datetime(at),
        "feed_json": payload,
    }


def make_table_df(spark, table, rows):
    """Create a DataFrame from dict rows using the table's export schema."""
    schema = EXPORT_SCHEMAS[table]
    return create_literal_df(
        spark, ([row[name] for name in schema.names] for row in rows), schema
    )


def make_df(spark, ddl, rows):
    return create_literal_df(spark, rows, StructType.fromDDL(ddl))


def add_to_export(export_dir, table, rows):
    """Append one Parquet file to a table in the export directory."""
    table_dir = Path(export_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        list(rows), to_arrow_schema(EXPORT_SCHEMAS[table])
    )
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def write_export(export_dir, **tables):
    """Write an export directory, creating empty tables for any that are not provided."""
    for table in EXPORT_SCHEMAS:
        add_to_export(export_dir, table, tables.get(table, []))
    return str(export_dir)


def exported_rows(export_dir, table):
    return pq.read_table(Path(export_dir) / f"{table}.parquet").to_pylist()
