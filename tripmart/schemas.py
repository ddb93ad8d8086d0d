"""Schemas of all datasets that are read from or written to storage."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

STRING = StringType()
BINARY = BinaryType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
TIMESTAMP_NTZ = TimestampNTZType()


def columns(*base_fields: StructField, **types: DataType) -> StructType:
    """Build a schema from existing fields, followed by `name=type` pairs."""
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in types.items())]
    )


# Landing tables: one row per unparsed file or document.

TRIP_CSV_FILES = columns(
    file_id=LONG, file_path=STRING, landed_at=TIMESTAMP, csv_text=STRING
)
TRIP_ARCHIVES = columns(
    archive_id=LONG, archive_name=STRING, fetched_at=TIMESTAMP, zip_bytes=BINARY
)
STATION_FEEDS = columns(
    fetch_id=LONG, feed_area=STRING, fetched_at=TIMESTAMP, feed_json=STRING
)

# Raw tables. Station ids look numeric but are strings: 1234.10 and 1234.1 are different ids.

TRIP_RECORD = columns(
    ride_id=STRING,
    rideable_type=STRING,
    started_at=TIMESTAMP_NTZ,
    ended_at=TIMESTAMP_NTZ,
    start_station_name=STRING,
    start_station_id=STRING,
    end_station_name=STRING,
    end_station_id=STRING,
    start_lat=DOUBLE,
    start_lng=DOUBLE,
    end_lat=DOUBLE,
    end_lng=DOUBLE,
    member_casual=STRING,
)
RAW_TRIPS = columns(
    *TRIP_RECORD, _source_file=STRING, _batch_month=DATE, _loaded_at=TIMESTAMP
)

STATION_LISTING = columns(
    station_id=STRING,
    short_name=STRING,
    name=STRING,
    lat=DOUBLE,
    lon=DOUBLE,
    region_id=STRING,
    capacity=LONG,
    is_charging=BOOLEAN,
)
RAW_STATIONS = columns(
    *STATION_LISTING,
    _feed_last_updated=TIMESTAMP,
    _snapshot_date=DATE,
    _loaded_at=TIMESTAMP,
)

# Intermediate tables.

STAGED_TRIPS = columns(
    ride_id=STRING,
    start_station_id=STRING,
    end_station_id=STRING,
    rideable_type=STRING,
    rider_type=STRING,
    start_station_name=STRING,
    end_station_name=STRING,
    start_lat=DOUBLE,
    start_lng=DOUBLE,
    end_lat=DOUBLE,
    end_lng=DOUBLE,
    started_at_local=TIMESTAMP_NTZ,
    started_at=TIMESTAMP,
    ended_at_local=TIMESTAMP_NTZ,
    ended_at=TIMESTAMP,
    is_dst_adjusted=BOOLEAN,
    _source_file=STRING,
    _batch_month=DATE,
    _loaded_at=TIMESTAMP,
)

STATION_STATE = columns(
    station_id=STRING,
    gbfs_station_id=STRING,
    station_name=STRING,
    region_id=STRING,
    capacity=LONG,
    is_charging=BOOLEAN,
    station_lat=DOUBLE,
    station_lng=DOUBLE,
)
STATION_VERSIONS = columns(
    *STATION_STATE, _snapshot_date=DATE, valid_from=TIMESTAMP, valid_to=TIMESTAMP
)

STATIONS_FROM_TRIPS = columns(
    station_id=STRING,
    station_name=STRING,
    station_lat=DOUBLE,
    station_lng=DOUBLE,
    first_trip_at=TIMESTAMP,
    last_trip_at=TIMESTAMP,
)

# Marts: the tables that dashboards and analysts rely on.

FCT_TRIPS = columns(
    ride_id=STRING,
    start_station_id=STRING,
    end_station_id=STRING,
    rideable_type=STRING,
    rider_type=STRING,
    duration_minutes=DOUBLE,
    distance_km=DOUBLE,
    has_end_station=BOOLEAN,
    is_round_trip=BOOLEAN,
    is_over_24h=BOOLEAN,
    is_dst_adjusted=BOOLEAN,
    started_date_local=DATE,
    started_hour_local=LONG,
    started_at_local=TIMESTAMP_NTZ,
    started_at=TIMESTAMP,
    ended_at_local=TIMESTAMP_NTZ,
    ended_at=TIMESTAMP,
    _batch_month=DATE,
)

FCT_STATION_DAILY = columns(
    station_id=STRING,
    date_day=DATE,
    departures_cnt=LONG,
    member_departures_cnt=LONG,
    casual_departures_cnt=LONG,
    electric_departures_cnt=LONG,
    arrivals_cnt=LONG,
    member_arrivals_cnt=LONG,
    casual_arrivals_cnt=LONG,
    electric_arrivals_cnt=LONG,
    net_flow=LONG,
)

DIM_STATIONS = columns(
    *STATION_STATE, is_in_gbfs=BOOLEAN, first_trip_at=TIMESTAMP, last_trip_at=TIMESTAMP
)

DIM_STATIONS_HISTORY = columns(
    *columns(station_version_key=STRING),
    *STATION_STATE,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
    is_in_gbfs=BOOLEAN,
    is_current=BOOLEAN,
)

DIM_DATE = columns(
    date_day=DATE,
    year=LONG,
    quarter=LONG,
    month=LONG,
    month_name=STRING,
    iso_week=LONG,
    day_of_week=LONG,
    day_name=STRING,
    is_weekend=BOOLEAN,
    month_start_date=DATE,
    week_start_date=DATE,
)

RPT_TRIPS_HOURLY = columns(
    date_day=DATE,
    hour_of_day=LONG,
    rider_type=STRING,
    rideable_type=STRING,
    month_start_date=DATE,
    day_name=STRING,
    day_of_week=LONG,
    is_weekend=BOOLEAN,
    trips_cnt=LONG,
    trips_under_24h_cnt=LONG,
    duration_minutes_under_24h_sum=DOUBLE,
    round_trips_cnt=LONG,
)

RPT_STATION_DAILY = columns(
    station_id=STRING,
    date_day=DATE,
    station_name=STRING,
    region_id=STRING,
    capacity=LONG,
    station_location=STRING,
    month_start_date=DATE,
    is_weekend=BOOLEAN,
    departures_cnt=LONG,
    arrivals_cnt=LONG,
    net_flow=LONG,
    electric_departures_cnt=LONG,
    electric_arrivals_cnt=LONG,
)
