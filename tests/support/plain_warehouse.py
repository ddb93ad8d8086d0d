"""In-memory reference warehouse that builds and checks models sequentially using plain SQL."""

import re
from datetime import date

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support.compare import sql_rows
from tripmart import plain_sql
from tripmart.sources.exports import EXPORT_SCHEMAS

# Direct upstream dependencies of each model, listed in build order.
INPUTS = {
    "stg_trips": (),
    "stg_stations": (),
    "dim_date": (),
    "trips_deduplicated": ("stg_trips",),
    "trips_enriched": ("trips_deduplicated",),
    "stations_current": ("stg_stations",),
    "stations_from_trips": ("trips_deduplicated",),
    "snp_stations": ("stations_current",),
    "dim_stations": ("stations_current", "stations_from_trips"),
    "dim_stations_history": ("snp_stations", "stations_from_trips"),
    "fct_trips": ("trips_enriched",),
    "fct_station_daily": ("trips_enriched",),
    "rpt_trips_hourly": ("fct_trips", "dim_date"),
    "rpt_station_daily": ("fct_station_daily", "dim_stations", "dim_date"),
}
_VIEWS = ("stg_trips", "stg_stations", "trips_enriched", "stations_current")
_ENDS = ("start_station_id", "end_station_id")
_SUMMED_MINUTES = "duration_minutes_under_24h_sum"


def model_and_downstream(model):
    """Return the model and all its downstream models."""
    selected = [model]
    for name, inputs in INPUTS.items():
        if set(inputs) & set(selected):
            selected.append(name)
    return selected


def without_quarantined(name, rows):
    """Return the rows of a raw table that are not quarantined."""
    columns = EXPORT_SCHEMAS[name].names
    quarantined = sql_rows(f"{name.removeprefix('raw_')}_quarantine", **{name: rows})
    quarantined_keys = {comparison_key(row, columns) for row in quarantined}
    return [
        row
        for row in _to_arrow_table(name, rows).to_pylist()
        if comparison_key(row, columns) not in quarantined_keys
    ]


def filter_valid_rows(name, rows):
    """Drop quarantined rows and trips that end before they start."""
    rows = without_quarantined(name, rows)
    if name != "raw_trips":
        return rows
    inverted_intervals = {
        (row["started_at_local"], row["ended_at_local"])
        for row in sql_rows("stg_trips", raw_trips=rows)
        if row["ended_at"] < row["started_at"]
    }
    return [
        row
        for row in rows
        if (row["started_at"], row["ended_at"]) not in inverted_intervals
    ]


def comparison_key(row, columns):
    """Build a key from `columns`, treating NaNs as equal and rounding summed minutes to seconds."""
    if _SUMMED_MINUTES in row:
        row = row | {_SUMMED_MINUTES: round(60 * row[_SUMMED_MINUTES])}
    return tuple(None if row[name] is None else str(row[name]) for name in columns)


def _to_arrow_table(name, rows):
    return pa.Table.from_pylist(rows, to_arrow_schema(EXPORT_SCHEMAS[name]))


class ReferenceWarehouse:
    """DuckDB warehouse initialized by building all models from the given raw rows."""

    def __init__(self, **raw):
        self._stored = {}
        self._connection = duckdb.connect()
        self._connection.execute("SET TimeZone = 'UTC'")
        for name, rows in raw.items():
            self.load(name, rows)
        for name in INPUTS:
            self.rebuild(name)

    def load(self, name, rows):
        """Overwrite a raw table with the given rows."""
        self._store(name, _to_arrow_table(name, rows))

    def rows(self, name):
        return (
            self._stored[name] if name in self._stored else self._derive(name)
        ).to_pylist()

    def stored_rows(self, name):
        return len(self._stored[name]) if name in self._stored else None

    def rebuild(self, name, definition=None):
        if name not in _VIEWS:
            self._stored.pop(name, None)
            self._store(name, self._derive(definition or name))

    def failing_checks(self, name):
        """Return (check name, column name) for each of the model's failing checks."""
        layers = {"stg": "staging", "trips": "intermediate", "stations": "intermediate"}
        return {
            (row["check_name"], row["column_name"])
            for row in self.rows(f"checks_{layers.get(name.split('_')[0], 'marts')}")
            if row["model_name"] == name and row["failures_cnt"]
        }

    def run_gated(self, names):
        """Refresh models whose inputs passed; return each model's status and failed check count."""
        results = {}

        def get_status(name):
            return results.get(name, ("passed",))[0]

        for name in names:
            if any(get_status(upstream) != "passed" for upstream in INPUTS[name]):
                results[name] = ("skipped", None)
                continue
            if name == "trips_deduplicated":
                self._advance_rides()
            elif name != "dim_date":
                self.rebuild(name)
            failing = self.failing_checks(name)
            if get_status("dim_stations") == "skipped":
                failing -= {
                    ("relationships", column) for column in ("station_id", *_ENDS)
                }
            results[name] = ("failed" if failing else "passed", len(failing))
        return results

    def _advance_rides(self):
        existing_rows = self.rows("trips_deduplicated")
        watermark = max(
            (row["_batch_month"] for row in existing_rows), default=date.min
        )
        incremental_rows = [
            row for row in self.rows("raw_trips") if row["_batch_month"] >= watermark
        ]
        station_ids = {
            row[column] for row in existing_rows + incremental_rows for column in _ENDS
        }
        padded_ids = {
            full_id[:-1]: full_id
            for full_id in station_ids
            if re.fullmatch(r"[0-9]+\.[0-9]0", full_id or "")
        }
        rides = [row for row in existing_rows if row["_batch_month"] < watermark] + [
            row | {column: padded_ids.get(row[column], row[column]) for column in _ENDS}
            for row in sql_rows("latest_copies", raw_trips=incremental_rows)
        ]
        schema = self._stored["trips_deduplicated"].schema
        self._store("trips_deduplicated", pa.Table.from_pylist(rides, schema))

    def _store(self, name, table):
        self._stored[name] = table
        self._connection.execute(f"DROP TABLE IF EXISTS {name}")
        self._connection.from_arrow(table).create(name)

    def _derive(self, name):
        return self._connection.sql(
            plain_sql.statement(name, self._stored)
        ).to_arrow_table()
