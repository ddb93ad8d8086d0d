"""Near-duplicate document detection using SimHash fingerprints and a Gray-order index."""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tripmart.llm.components import (
    connected_components,
    union_components,
    with_clusters,
)
from tripmart.llm.gray_index import GrayIndex
from tripmart.llm.tables import (
    DOCUMENT_KEY,
    document_key,
    sanitize_text,
    with_decisions,
)
from tripmart.operators.materialize import (
    Measured,
    materialize_with_stats,
    spill_to_parquet,
)

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15

# Target number of fingerprints per shard index, assuming a uniform distribution.
_TARGET_SHARD_ROWS = 1 << 12


def cluster_by_simhash(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_rows: int = 1 << 20,
) -> DataFrame:
    """Return each document's `fingerprint` and near-duplicate cluster.

    All fingerprints within Hamming distance `max_distance` are linked, with no false negatives.
    `component_id` is the cluster's smallest id and `class_size` is its row count. `is_first` flags
    the document with that id, breaking ties by smallest `text_hash`. Null ids sort last, and
    duplicate rows get identical results. Texts without words have fingerprint 0, which is linked
    like any other. Each task indexes at most `shard_rows` fingerprints at a time.
    """
    fingerprint = simhash_fingerprint(sanitize_text(), shingle_words).alias("node")
    fingerprinted = materialize_with_stats(
        documents.select(*document_key(), fingerprint), spill_to_parquet
    )
    links = find_near_duplicate_links(
        fingerprinted.select("node"), max_distance, shard_rows
    )
    return with_clusters(
        fingerprinted.rows, connected_components(links), *DOCUMENT_KEY
    ).select(
        *DOCUMENT_KEY,
        F.col("node").alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
        "class_size",
        F.col("first").eqNullSafe(F.struct(*DOCUMENT_KEY)).alias("is_first"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep only the first row of each `cluster_by_simhash` cluster, preserving all columns."""
    clusters = cluster_by_simhash(documents, shingle_words, max_distance)
    key_counts = (
        clusters.where(F.col("class_size") > 1)
        .groupBy(*DOCUMENT_KEY, "is_first")
        .count()
    )
    duplicates = key_counts.where(~F.col("is_first") | (F.col("count") > 1)).drop(
        "count"
    )
    decisions = materialize_with_stats(
        duplicates, spill_to_parquet, repeated=F.count_if("is_first")
    )
    annotated = with_decisions(documents, decisions)
    deduplicated = annotated.where(F.isnull("is_first"))
    if decisions.metrics["repeated"]:
        deduplicated = deduplicated.unionByName(
            annotated.where("is_first").dropDuplicates(DOCUMENT_KEY)
        )
    return deduplicated.select("document.*")


def simhash_fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash as the strict bitwise majority of the word shingles' XXH64 hashes.

    Lowercasing and whitespace tokenization are ASCII-only. A text shorter than `shingle_words`
    words is treated as a single shingle.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        tokenized = (
            value.as_py().lower().split() for value in texts.cast(pa.large_binary())
        )
        fingerprints = b"".join(
            _compute_simhash(words, shingle_words) for words in tokenized
        )
        return pa.array(np.frombuffer(fingerprints, np.int64))

    return simhash(text)


def find_near_duplicate_links(
    fingerprints: Measured, max_distance: int, shard_rows: int
) -> Measured:
    """Return (`node`, `other`) edges with the same connected components as all near-duplicate pairs.

    Each shard is indexed and searched independently and emits at most one edge per fingerprint.
    """

    def search_shard(shard: pa.Table) -> pa.Table:
        index = GrayIndex(shard["node"].to_numpy().view(np.uint64))
        roots = np.arange(len(index.codes))
        for left, right in index.near_pairs(max_distance):
            roots = union_components(roots, left, right)
        codes = index.codes.view(np.int64)
        is_non_root = codes != codes[roots]
        return pa.table(
            {"node": codes[is_non_root], "other": codes[roots][is_non_root]}
        )

    shards = reduce(
        DataFrame.union, _shard_fingerprints(fingerprints, max_distance + 1, shard_rows)
    )
    links = shards.groupBy("mask", "pattern").applyInArrow(
        search_shard, "node long, other long"
    )
    return materialize_with_stats(links, spill_to_parquet)


def _compute_simhash(words: list[bytes], shingle_words: int) -> bytes:
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted, strict=False)), repeat(_HASH_SEED)
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _shard_fingerprints(
    fingerprints: Measured, n_masks: int, shard_rows: int
) -> Iterator[DataFrame]:
    """Shard the distinct fingerprints so that every near-duplicate pair shares at least one shard.

    A shard holds the fingerprints with the same bit `pattern` under a `mask`. The number of
    disjoint masks is the maximum Hamming distance plus one, so each pair matches under at least one
    mask. Oversized shards are split recursively in the same way, using the bits outside their mask.
    """
    mask_bits = math.ceil(math.log2(max(fingerprints.count / _TARGET_SHARD_ROWS, 2)))
    refined_masks = {0: _refine_masks(0, n_masks, mask_bits)}
    shards = fingerprints.rows.distinct().withColumn(
        "mask", F.explode(_long_array_literal(refined_masks[0]))
    )
    while True:
        shards = spill_to_parquet(
            shards.select("node", "mask", F.expr("node & mask AS pattern"))
        )
        shard_sizes = shards.groupBy("mask", "pattern").count()
        oversized_counts = shard_sizes.where(
            F.col("count") > max(shard_rows, 1 << n_masks)
        )
        oversized = materialize_with_stats(
            oversized_counts, spill_to_parquet, masks=F.collect_set("mask")
        )
        if not oversized.count:
            yield shards
            return
        yield shards.join(oversized.hinted, ["mask", "pattern"], "left_anti").select(
            shards.columns
        )
        refined_masks = {
            mask: _refine_masks(mask, n_masks, 64)
            for mask in oversized.metrics["masks"]
        }
        mask_lookup = F.map_from_arrays(
            _long_array_literal(list(refined_masks)),
            F.array(*map(_long_array_literal, refined_masks.values())),
        )
        to_reshard = shards.join(oversized.hinted, ["mask", "pattern"], "left_semi")
        shards = to_reshard.select(
            "node", F.explode(mask_lookup[F.col("mask")]).alias("mask")
        ).distinct()


def _refine_masks(mask: int, n_masks: int, max_bits: int) -> list[int]:
    """Return signed 64-bit masks that each extend `mask` with a disjoint set of unused bits."""
    bit_values = [*(1 << bit for bit in range(63)), -1 << 63]
    unused_bits = [value for value in bit_values if not mask & value]
    return [mask + sum(unused_bits[i::n_masks][:max_bits]) for i in range(n_masks)]


def _long_array_literal(values: list[int]) -> Column:
    return F.array(*(F.lit(value).cast("long") for value in values))
