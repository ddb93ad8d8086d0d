"""Helpers to compare results regardless of row order and run the reference SQL on DuckDB."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from tripmart import plain_sql
from tripmart.sources.exports import EXPORT_SCHEMAS


def collect_rows(df):
    return df.toArrow().to_pylist()


def collect_sorted_values(df, *columns):
    """Collect the given columns as a sorted list of tuples, or of scalars for a single column."""
    rows = sorted(
        collect_rows(df.select(*columns)), key=lambda row: _sort_key(row, columns)
    )
    return [
        tuple(row.values()) if len(columns) > 1 else row[columns[0]] for row in rows
    ]


def sql_table(name, folder=None, **table_overrides):
    """Run the named SQL query on an export folder, optionally overriding tables with row lists."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table, schema in EXPORT_SCHEMAS.items():
            if table in table_overrides:
                arrow_table = pa.Table.from_pylist(
                    table_overrides[table], to_arrow_schema(schema)
                )
                connection.from_arrow(arrow_table).create(table)
            elif folder:
                path = Path(folder) / f"{table}.parquet"
                connection.read_parquet(
                    str(path / "*" if path.is_dir() else path)
                ).create(table)
        return connection.sql(plain_sql.statement(name)).to_arrow_table()


def sql_rows(name, folder=None, **table_overrides):
    return sql_table(name, folder, **table_overrides).to_pylist()


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts are equal as multisets, within floating-point tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not expected:
        return
    assert sorted(actual[0]) == sorted(expected[0])
    float_columns = {
        name
        for row in expected
        for name, value in row.items()
        if isinstance(value, float)
    }
    columns = sorted(expected[0], key=float_columns.__contains__)
    sorted_rows = (
        sorted(rows, key=lambda row: _sort_key(row, columns))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_rows, strict=True):
        mismatches = [
            name
            for name in columns
            if not _values_match(actual_row[name], expected_row[name])
        ]
        assert (
            not mismatches
        ), f"{mismatches} differ:\n found  {actual_row}\n wanted {expected_row}"


def _sort_key(row, columns):
    def to_comparable(value):
        if value is None or value != value:
            return (0 if value is None else 2,)
        if isinstance(value, datetime) and value.tzinfo:
            return (1, value.astimezone(UTC))
        return (1, round(value, 6) if isinstance(value, float) else value)

    return [to_comparable(row[name]) for name in columns]


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
