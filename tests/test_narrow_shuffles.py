"""Tests that operators which avoid shuffling wide rows match their unoptimized equivalents."""

from datetime import UTC, datetime
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.support.compare import collect_sorted_values
from tests.support.metrics import track_row_metrics
from tests.support.samples import make_df
from tripmart.models.trips import latest_copies, get_latest_records_single_scan
from tripmart.operators import ranges, sieve
from tripmart.plans import trial
from tripmart.plans.live import LiveModels


def assert_same_rows(left, right):
    assert left.exceptAll(right).union(right.exceptAll(left)).count() == 0


def test_range_partitions_are_ordered_and_preserve_all_values(spark, monkeypatch):
    monkeypatch.setattr(ranges, "_MOST_RANGE_ROWS", 2_500)
    monkeypatch.setattr(ranges, "_BUFFER_BYTES", 1)
    df = spark.range(24_000, numPartitions=2).selectExpr(
        "elt(int(id % 5) + 1, null, '', 'é', 'z', '😀') AS name",
        "if(id % 3 = 0, null, TIMESTAMP_NTZ '2025-10-05 02:15:00.000001') AS clock",
        "if(id % 4 = 0, null, timestamp_micros(id * 9999999999999)) AS instant",
        "double(elt(int(id % 4) + 1, 'NaN', '-Infinity', null, '0.1')) AS size",
        "id",
    )
    df = df.select(F.lit(datetime(1900, 1, 1, tzinfo=UTC)).alias("early"), "*")
    repartitioned = ranges.repartition_by_range(df, ["name", "id"])
    with_partition_id = repartitioned.withColumn(
        "task", F.spark_partition_id()
    ).localCheckpoint()
    partition_ids = [
        row.task
        for row in with_partition_id.orderBy("name", "id").select("task").collect()
    ]
    assert len(set(partition_ids)) >= 9 and all(
        prev <= curr for prev, curr in pairwise(partition_ids)
    )
    assert_same_rows(with_partition_id.drop("task"), df)


def test_shuffle_bytes_per_row_stay_low_with_many_range_partitions(spark, monkeypatch):
    monkeypatch.setattr(ranges, "_BUFFER_BYTES", 1_000_000)
    df = spark.range(200_000, numPartitions=1).selectExpr(
        "xxhash64(id) AS key", "sha2(string(id % 200), 512) AS name"
    )
    checksum_exprs = F.count("*"), F.bit_xor(F.xxhash64("key", "name"))
    expected = df.select(*checksum_exprs).first()
    bytes_per_row = []
    for max_range_rows in (50_000, 5_000):
        monkeypatch.setattr(ranges, "_MOST_RANGE_ROWS", max_range_rows)
        repartitioned = ranges.repartition_by_range(df, ["key"])
        with track_row_metrics(spark) as metrics:
            assert repartitioned.select(*checksum_exprs).first() == expected
        bytes_per_row.append(metrics["shuffled_bytes"] / 200_000)
    assert max(bytes_per_row) < 20


@pytest.mark.parametrize(("word_bits", "most_caught"), [(20, 1_010), (2, 10_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, word_bits, most_caught
):
    monkeypatch.setattr(sieve, "_WORD_BITS", word_bits)
    df = spark.range(10_000)
    id_hash = F.xxhash64("id")
    inserted_hashes = df.where("id < 1000").select(id_hash.alias("hash"))
    matched, unmatched = (
        collect_sorted_values(split_df, "id")
        for split_df in sieve.BloomFilter(inserted_hashes).split(df, id_hash)
    )
    assert sorted(matched + unmatched) == list(range(10_000))
    assert set(range(1000)) <= set(matched) and len(matched) <= most_caught


def test_ranking_only_duplicate_rides_matches_single_scan_deduplication(
    spark, awkward_dir
):
    staged = LiveModels(spark, awkward_dir)["stg_trips"]
    assert_same_rows(latest_copies(staged), get_latest_records_single_scan(staged))


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_differences_are_counted_exactly(spark, monkeypatch, hashes_collide):
    if hashes_collide:
        original_hash = trial._row_hash
        monkeypatch.setattr(
            trial, "_row_hash", lambda names, seed: original_hash(names, seed) * seed
        )
    schema = "key string, a double, b double"
    nan = float("nan")
    common_rows = [("nan", nan, None), (None, 1.0, 1.0), ("twice", 1.0, 1.0)]
    old_rows = [
        ("zero", 0.0, 1.0),
        ("moved", 1.0, None),
        ("twice", 1.0, 1.0),
        (None, 2.0, 2.0),
    ]
    new_rows = [
        ("zero", -0.0, 1.0),
        ("moved", None, 1.0),
        ("added", 1.0, 1.0),
        (None, 3.0, 3.0),
    ]
    dfs = (make_df(spark, schema, common_rows + rows) for rows in (new_rows, old_rows))
    assert trial.count_differences(*dfs, ["key"]) == (1, 1, 2, 4)


def test_unchanged_rows_are_compared_without_shuffling_their_values(spark):
    old_df = spark.range(20_000).selectExpr("id", "sha2(string(id), 512) AS value")
    new_df = old_df.withColumn("value", F.when(F.col("id") >= 100, F.col("value")))
    with track_row_metrics(spark) as metrics:
        assert trial.count_differences(new_df, old_df, ["id"]) == (0, 0, 100, 19_900)
    assert metrics["shuffled_bytes"] / 20_000 < 40
