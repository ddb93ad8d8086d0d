import math
import os
import zlib
from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import edge_case_documents, sample, table
from tests.support.compare import collect_rows
from tests.support.metrics import track_row_metrics
from tripmart.llm import packing, queries
from tripmart.llm.packing import (
    assemble_sequences,
    find_best_fit_window,
    pack_documents,
    plan_slots,
)
from tripmart.operators.materialize import BROADCAST_LIMIT_SETTING, spill_to_parquet


def tokenizer_file(name=queries.TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_ids(texts, name=queries.TOKENIZER):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [
        (*tokenizer.encode(text or "", add_special_tokens=False).ids, 1)
        for text in texts
    ]


def assert_contiguous_packing(pieces, capacity):
    """Assert that pieces are contiguous and within capacity; return token counts per sequence."""
    lengths = defaultdict(int)
    for piece in sorted(
        pieces, key=lambda piece: (piece["sequence_id"], piece["offset"])
    ):
        assert piece["offset"] == lengths[piece["sequence_id"]] and piece["length"] > 0
        lengths[piece["sequence_id"]] += piece["length"]
    assert (
        list(lengths) == list(range(len(lengths))) and max(lengths.values()) <= capacity
    )
    return list(lengths.values())


@given(st.lists(st.integers(1, 30), min_size=1, max_size=10))
def test_best_fit_window_maximizes_fill_and_includes_longest_piece(pieces):
    *others, longest = sorted(pieces)
    subsets = (
        subset for size in range(len(pieces)) for subset in combinations(others, size)
    )
    max_fill = max(
        total for subset in subsets if (total := longest + sum(subset)) <= 30
    )
    window = find_best_fit_window(Counter(pieces), sorted(set(pieces)), 30)
    assert (
        sum(window.elements()) == max_fill
        and window <= Counter(pieces)
        and window[longest]
    )


@given(st.dictionaries(st.integers(1, 64), st.integers(1, 10**12)), st.integers(0, 64))
def test_slot_plan_covers_all_pieces_and_has_bounded_size(counts, max_slack):
    plan = plan_slots(counts, 64, max_slack)
    planned_counts = Counter()
    for slots in plan:
        assert slots.first_rank == planned_counts[slots.length]
        planned_counts[slots.length] += slots.pieces
    assert planned_counts == counts and len(plan) <= 20 * len(counts)


def test_query_packs_each_token_once_with_low_padding(spark, sample_dir):
    doc_ids, texts = zip(
        *sample(sample_dir, "documents", "doc_id", "text"), strict=True
    )
    expected = dict(zip(doc_ids, token_ids(texts), strict=True))
    pieces = collect_rows(queries.packed_sequences(spark, sample_dir))
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        ids = expected[piece["doc_id"]]
        piece_tokens = np.array(ids[piece["start"] :][: piece["length"]], "<u4")
        assert (piece["start"], piece["doc_tokens"]) == (
            token_counts[piece["doc_id"]],
            len(ids),
        )
        assert piece["ids_crc32"] == zlib.crc32(piece_tokens.tobytes())
        token_counts[piece["doc_id"]] += piece["length"]
    assert token_counts == {doc_id: len(ids) for doc_id, ids in expected.items()}
    assert (
        len(assert_contiguous_packing(pieces, 2048))
        <= math.ceil(token_counts.total() / 2048) + 1
    )
    assert len(pieces) <= 1.03 * sum(
        math.ceil(count / 2048) for count in token_counts.values()
    )


@pytest.mark.parametrize("name", [queries.TOKENIZER, "byte_bpe_50k.json"])
def test_assembled_sequences_preserve_tokens_of_edge_case_rows(spark, name):
    rows = [
        *edge_case_documents(),
        (1, "It's é ́x ΟΔΟΣ <|endoftext|>a\x85b\x1cc " + "z" * 500),
    ]
    pieces_df = pack_documents(
        table(spark, "documents", rows), tokenizer_file(name), 1, capacity=256
    )
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_rows(assemble_sequences(pieces_df, 0, 256))
    }
    actual = Counter()
    for piece in (pieces := collect_rows(pieces_df)):
        ids = np.frombuffer(sequences[piece["sequence_id"]], "<u4", 256).tolist()
        piece_tokens = ids[piece["offset"] :][: piece["length"]]
        actual.update(
            (piece["doc_id"], *token)
            for token in enumerate(piece_tokens, piece["start"])
        )
    expected = zip(rows, token_ids([text for _, text in rows], name), strict=True)
    assert actual == Counter(
        (row[0], *token) for row, ids in expected for token in enumerate(ids)
    )
    assert min(assert_contiguous_packing(pieces, 256)[:-1]) >= 254


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(("max_padding", "share_of_sequences"), [(0, 0.6), (1, 1)])
def test_documents_are_split_only_when_padding_limit_requires_it(
    spark, max_padding, share_of_sequences
):
    docs = table(spark, "documents", [(doc_id, "a " * 59) for doc_id in range(500)])
    pieces = collect_rows(pack_documents(docs, tokenizer_file(), 1, 100, max_padding))
    assert len(assert_contiguous_packing(pieces, 100)) == 500 * share_of_sequences


@pytest.mark.usefixtures("without_broadcasts")
def test_shuffles_few_pieces_with_broadcast_limit_of_one_row_per_partition(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "_POOLED_TOKENS", 100_000)
    spark.conf.set(BROADCAST_LIMIT_SETTING, str(3 * 72))
    rng = Random(1)
    sizes = [int(rng.lognormvariate(4.5, 1)) for _ in range(9000)]
    docs = spill_to_parquet(
        table(spark, "documents", list(enumerate("a " * size for size in sizes)))
    )
    with track_row_metrics(spark) as metrics:
        pieces = collect_rows(pack_documents(docs, tokenizer_file(), 1, capacity=256))
    sequence_lengths = assert_contiguous_packing(pieces, 256)
    assert (
        sum(sequence_lengths)
        == sum(sizes) + len(sizes)
        > 0.999 * 256 * len(sequence_lengths)
    )
    assert 0 < metrics["shuffled"] < len(pieces) / 10


def test_remainders_are_packed_together_across_partitions(spark):
    docs = spark.range(200, numPartitions=2).selectExpr(
        "id AS doc_id", "repeat('a ', if(id < 100, 69, 29)) AS text"
    )
    pieces = collect_rows(pack_documents(docs, tokenizer_file(), 1, capacity=100))
    assert (len(pieces), assert_contiguous_packing(pieces, 100)) == (200, [100] * 100)


def test_empty_input(spark):
    assert pack_documents(table(spark, "documents", []), tokenizer_file(), 1).isEmpty()
