"""Tests for table commits, partition overwrites and contract enforcement."""

from datetime import date
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support.compare import collect_sorted_values
from tests.support.samples import make_table_df, month, make_trip, make_df, write_export
from tripmart.schemas import DATE, LONG, STRING, columns
from tripmart.sources.exports import get_export_path
from tripmart.storage.contract import Contract, ContractViolation
from tripmart.storage.files import Folder
from tripmart.storage.journal import Journal
from tripmart.storage.raw import RAW_TRIPS, RawTable
from tripmart.storage.table import Table

JAN, FEB, MAR = (date(2026, month_number, 1) for month_number in (1, 2, 3))
CONTRACT = Contract(
    columns(key=STRING, day=DATE, size=LONG), ("key",), partition_by="day"
)


def rows(spark, *values):
    return make_df(spark, "key string, day date, size long", values)


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, str(tmp_path / "a table"), CONTRACT)
    table.overwrite(rows(spark, ("a", JAN, 1), ("b", FEB, 2)))
    return table


def test_new_table_is_empty(spark, tmp_path):
    table = Table(spark, str(tmp_path / "new"), CONTRACT)
    assert (table.version, table.high_water_mark(), table.read().count()) == (
        0,
        None,
        0,
    )
    assert table.read().columns == ["key", "day", "size"]


def test_replace_partitions_affects_only_written_and_cleared_partitions(spark, table):
    assert (
        table.replace_partitions(
            rows(spark, ("c", MAR, 3)), clear=[FEB], notes={"run": 2}
        )
        == 1
    )
    assert collect_sorted_values(table.read(), "key", "day") == [("a", JAN), ("c", MAR)]
    assert (table.partitions(), table.notes) == ([JAN, MAR], {"run": 2})
    assert [Path(folder).name for folder in table.unused_folders()] == [
        "day=2026-02-01"
    ]


def test_self_overwrite_preserves_existing_reader_snapshot(table):
    snapshot_df = table.read()
    table.overwrite(
        snapshot_df.select((F.col("size") * 10).alias("size"), "day", "key")
    )
    assert table.read().columns == ["key", "day", "size"]
    assert (
        collect_sorted_values(snapshot_df, "size"),
        collect_sorted_values(table.read(), "size"),
    ) == ([1, 2], [10, 20])


@pytest.mark.parametrize(
    ("expressions", "problem", "column"),
    [
        (["key", "day"], "missing_column", "size"),
        (["key AS KEY", "day", "size"], "missing_column", "key"),
        (["*", "1 AS note"], "extra_column", "note"),
        (["*", "size"], "extra_column", "size"),
        (["key", "day", "int(size) AS size"], "wrong_type", "size"),
        (["nullif(key, 'b') AS key", "day", "size"], "null_value", "key"),
    ],
)
def test_contract_violation_leaves_table_unchanged(table, expressions, problem, column):
    for write in (table.overwrite, table.replace_partitions):
        with pytest.raises(ContractViolation) as exc_info:
            write(table.read().selectExpr(*expressions))
        assert (exc_info.value.problem, exc_info.value.column) == (problem, column)
    assert (table.version, collect_sorted_values(table.read(), "key")) == (
        1,
        ["a", "b"],
    )


def test_failed_write_leaves_table_unchanged(table):
    failing_expr = F.when(F.col("key") == "b", F.raise_error("lost")).otherwise(
        F.col("size")
    )
    with pytest.raises(PySparkException):
        table.overwrite(table.read().withColumn("size", failing_expr))
    assert collect_sorted_values(table.read(), "key") == ["a", "b"]


def test_adding_columns_requires_full_refresh(spark, table):
    evolved_contract = Contract(
        columns(*CONTRACT.schema, note=STRING), partition_by="day"
    )
    evolved_table = Table(spark, table.path, evolved_contract)
    new_df = rows(spark, ("c", MAR, 3)).withColumn("note", F.lit("new"))
    with pytest.raises(ContractViolation, match="extra_column at note"):
        evolved_table.replace_partitions(new_df)
    evolved_table.overwrite(new_df)
    assert collect_sorted_values(table.read(), "key", "note") == [("c", "new")]


def test_clustered_write_sorts_rows_and_splits_skewed_value_across_files(
    spark, tmp_path
):
    contract = Contract(CONTRACT.schema, partition_by="day", cluster_by=("size", "key"))
    table = Table(spark, str(tmp_path), contract)
    skewed_df = spark.range(150_000).selectExpr(
        "sha2(string(id), 256) AS key",
        "DATE '2026-01-01' AS day",
        "if(id % 2 = 0, 0, id) AS size",
    )
    table.overwrite(skewed_df)
    paths = sorted(tmp_path.rglob("*.parquet"))
    values_by_file = [pq.read_table(path)["size"].to_pylist() for path in paths]
    assert all(
        low <= high
        for low, high in pairwise(size for sizes in values_by_file for size in sizes)
    )
    assert sum(0 in sizes for sizes in values_by_file) > 1


def test_loaded_partitions_override_registered_export(spark, tmp_path):
    exported_trips = [
        make_trip("a", "2026-01"),
        make_trip("b", "2026-02"),
        make_trip("c", "2026-03"),
    ]
    export_path = get_export_path(
        write_export(tmp_path / "export", raw_trips=exported_trips), "raw_trips"
    )
    table = RawTable(spark, str(tmp_path / "raw"), RAW_TRIPS)
    table.adopt(export_path)
    assert not list((tmp_path / "raw").rglob("*.parquet"))

    new_trips = [make_trip("B", "2026-02"), make_trip("D", "2026-04")]
    table.replace_partitions(make_table_df(spark, "raw_trips", new_trips))
    table.adopt(export_path)
    assert collect_sorted_values(table.read(), "ride_id") == ["B", "D", "a", "c"]
    assert collect_sorted_values(table.read_partitions([FEB, MAR]), "ride_id") == [
        "B",
        "c",
    ]
    assert (table.high_water_mark(), table.unused_folders()) == (month("2026-04"), [])


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("1.json", "é")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "other")
    assert folder.read_text("1.json") == "é"


def test_journal_reads_records_appended_by_another_instance(spark, tmp_path):
    reader = Journal(spark, str(tmp_path))
    writer = Journal(spark, str(tmp_path))
    for number in range(1, 14):
        writer.append({"number": number})
        assert Journal(spark, str(tmp_path)).latest() == {"number": number}
    assert [record["number"] for record in reader.records()] == list(range(1, 14))
