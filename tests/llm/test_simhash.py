import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    row_multiset,
    edge_case_documents,
    sample,
    min_component_ids,
    table,
)
from tripmart.llm import queries, simhash
from tripmart.llm.gray_index import GrayIndex, gray_rank
from tripmart.operators.materialize import materialize_with_stats


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1)) if words]
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def near_pairs(codes, max_distance):
    pairs = combinations(range(len(codes)), 2)
    return [
        (a, b) for a, b in pairs if (codes[a] ^ codes[b]).bit_count() <= max_distance
    ]


def reference_clusters(rows):
    ids = [row[0] for row in rows]
    codes = [reference_fingerprint(row[1]) for row in rows]
    return list(
        zip(ids, codes, min_component_ids(ids, near_pairs(codes, 3)), strict=True)
    )


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 3, 12345, 2**63, 2**64 - 1], np.uint64)
    assert gray_rank(ranks ^ ranks >> 1).tolist() == ranks.tolist()


@given(
    st.lists(st.integers(0, 2**64 - 1), min_size=1, max_size=5),
    st.lists(st.sets(st.integers(0, 63), max_size=4), max_size=25),
    st.integers(0, 5),
)
def test_gray_index_near_pairs_match_brute_force(base_codes, bit_flips, max_distance):
    codes = [
        base ^ sum(1 << bit for bit in bits)
        for base in base_codes
        for bits in bit_flips
    ]
    index = GrayIndex(np.array(codes, np.uint64))
    actual = [
        (b, a)
        for batch in index.near_pairs(max_distance)
        for a, b in zip(*batch, strict=True)
    ]
    assert sorted(actual) == near_pairs(index.codes.tolist(), max_distance)


def test_simhash_duplicates_matches_brute_force(spark, sample_dir):
    expected = reference_clusters(sample(sample_dir, "documents", "doc_id", "text"))
    assert sum(doc_id != component_id for doc_id, _, component_id in expected) > 50
    actual = row_multiset(queries.simhash_duplicates(spark, sample_dir), "*")
    assert actual == Counter(
        (doc_id, f"{code:016x}", component_id)
        for doc_id, code, component_id in expected
    )


def test_edge_case_documents_match_brute_force(spark):
    clusters_df = simhash.cluster_by_simhash(
        table(spark, "documents", edge_case_documents())
    )
    rows = row_multiset(clusters_df, "doc_id", "fingerprint", "component_id").elements()
    unsigned_rows = Counter(
        (doc_id, code % 2**64, component_id) for doc_id, code, component_id in rows
    )
    assert unsigned_rows == Counter(reference_clusters(edge_case_documents()))


@pytest.mark.usefixtures("without_broadcasts")
def test_splitting_oversized_shards_preserves_connected_components(spark):
    rng = Random(2)
    codes = sorted(
        {sum(1 << bit for bit in rng.sample(range(30), 5)) for _ in range(600)}
    )
    nodes = materialize_with_stats(
        spark.createDataFrame([(code,) for code in codes], "node long")
    )
    links = row_multiset(
        simhash.find_near_duplicate_links(nodes, 3, shard_rows=60).rows, "node", "other"
    )
    component_ids = min_component_ids(
        codes, [tuple(map(codes.index, link)) for link in links]
    )
    assert component_ids == min_component_ids(codes, near_pairs(codes, 3))
    assert 100 < len(set(component_ids)) < 550


def test_empty_input_returns_no_rows(spark):
    assert simhash.cluster_by_simhash(table(spark, "documents", [])).count() == 0
