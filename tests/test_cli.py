"""Tests for the CLI commands and their exit codes."""

from tests.support.samples import make_listing, make_trip, write_export
from tripmart.cli import main


def test_failing_check_fails_only_commands_that_run_checks(spark, tmp_path, capsys):
    invalid_trip = make_trip(member_casual="visitor")
    export_dir = write_export(
        tmp_path / "export", raw_trips=[invalid_trip], raw_stations=[make_listing()]
    )
    warehouse_dir = str(tmp_path / "warehouse")
    assert main(["build", export_dir, warehouse_dir, "--gated"]) == 1
    assert main(["build", export_dir, warehouse_dir]) == 0
    assert (
        main(["monthly", export_dir, warehouse_dir])
        == main(["daily", export_dir, warehouse_dir])
        == 0
    )
    assert main(["check", warehouse_dir]) == 1
    assert main(["sql", warehouse_dir, "SELECT upper(rider_type) FROM fct_trips"]) == 0
    stdout = capsys.readouterr().out
    assert "stg_trips: accepted_values(rider_type) has 1 failures\n48 of 49" in stdout
    assert "VISITOR" in stdout


def test_query_command_writes_parquet_output(spark, sample_dir, tmp_path):
    output_dir = str(tmp_path / "worst")
    assert main(["query", "load_coverage", sample_dir, "--output", output_dir]) == 0
    assert spark.read.parquet(output_dir).where("status = 'next'").count() == 2
