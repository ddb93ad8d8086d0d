"""Tests for the archive reader on redelivered monthly archives with each type of corruption."""

import pyarrow.parquet as pq
import pytest

from tests.support import by_hand
from tests.support.compare import collect_sorted_values
from tests.support.expected import assert_matches_reference
from tests.support.samples import write_export
from tripmart.queries import QUERIES


@pytest.fixture(scope="module")
def resent_dir(sample_dir, tmp_path_factory):
    archives = pq.read_table(f"{sample_dir}/resent_trip_archives.parquet").to_pylist()
    return write_export(tmp_path_factory.mktemp("resent"), trip_archives=archives)


def test_only_valid_month_is_loaded(spark, resent_dir):
    loaded = QUERIES["load_trip_archives"](spark, resent_dir).toArrow()
    assert_matches_reference("load_trip_archives", loaded, resent_dir)
    assert len(loaded["_batch_month"].unique()) == 1


def test_audit_flags_exactly_the_corrupt_archives(spark, resent_dir):
    audit = QUERIES["trip_archive_audit"](spark, resent_dir)
    expected = by_hand.trip_archive_audit(resent_dir)
    expected_flags = {row["archive_name"]: row["blocks_month"] for row in expected}
    assert (
        dict(collect_sorted_values(audit, "archive_name", "blocks_month"))
        == expected_flags
    )
    assert set(expected_flags.values()) == {True, False}
