"""Benchmark contamination detection in training documents using winnowing.

A window's fingerprint is the minimum hash of its word n-grams. It depends only on the window's
words, so a window shared by two texts has the same fingerprint in both. Adjacent windows usually
share a fingerprint, so there are far fewer fingerprints than windows. See
Schleimer et al., "Winnowing: Local Algorithms for Document Fingerprinting".
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.spans import merge_spans
from tripmart.llm.tables import (
    DOCUMENT_KEY,
    document_key,
    join_documents,
    sanitize_text,
    with_decisions,
)
from tripmart.llm.words import (
    WordIndex,
    to_list_array,
    byte_class,
    chunk_texts,
    concat_ranges,
    mix64,
    sliding_reduce,
)
from tripmart.operators.joins import HotKeyConfig, join_lookup
from tripmart.operators.materialize import (
    Measured,
    materialize_with_stats,
    spill_to_parquet,
)

# Digits, lowercase letters and all non-ASCII bytes.
_WORD_BYTES = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")

# The Bloom filter has at most this many 64-bit cells (32 MiB). Three 6-bit groups of a fingerprint
# select the bits within a cell, and the higher bits select the cell.
_MAX_FILTER_CELLS = 1 << 22
_BIT_SHIFTS, _CELL_SHIFT = (0, 6, 12), 18

_WINNOWED_SCHEMA = """
    n_words long,
    stretches array<struct<fingerprint: long, start: long, size: long, words: array<string>>>
"""

# Returns a mask of windows to keep, given the words, the window size and each window's fingerprint.
_WindowPredicate = Callable[[WordIndex, int, np.ndarray], np.ndarray]


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = 10,
    ngram_size: int = 6,
) -> DataFrame:
    """Return each document's `n_words` and its benchmark matches of `window_words` words.

    ASCII letters are lowercased, and non-alphanumeric ASCII characters delimit words. A non-empty
    item shorter than `window_words` is treated as one window. There are no false negatives, and
    every match is verified.

    `spans` holds the `start` and exclusive `end` word offsets of each range covered by matching
    windows, `n_hit` counts the words in those ranges, and `item_ids` lists the distinct matching
    items. Items with a null id are matched but not listed. Duplicate documents get equal results.
    """
    winnowed_df, matches_df = _find_matching_windows(
        documents_df, benchmark_df, window_words, ngram_size
    )
    item_ids = F.array_distinct(F.flatten(F.collect_list("item_ids"))).alias("item_ids")
    matches_by_span = matches_df.groupBy(*DOCUMENT_KEY, "start", "end")
    spans_df = merge_spans(
        matches_by_span.agg(F.collect_set("item_id").alias("item_ids")), item_ids
    )
    contamination_df = spans_df.groupBy(*DOCUMENT_KEY).agg(
        F.sum(F.col("end") - F.col("start")).alias("n_hit"),
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
        item_ids,
    )
    return join_documents(winnowed_df, contamination_df).select(
        "doc_id",
        "n_words",
        F.zeroifnull("n_hit").alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.sort_array(F.coalesce("item_ids", F.array())).alias("item_ids"),
    )


def drop_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = 10,
    ngram_size: int = 6,
) -> DataFrame:
    """Return the documents with no `find_contamination` matches, preserving all columns."""
    _, matches_df = _find_matching_windows(
        documents_df, benchmark_df, window_words, ngram_size
    )
    contaminated_df = matches_df.select(
        *DOCUMENT_KEY, F.lit(True).alias("is_leak")
    ).distinct()
    flagged_df = with_decisions(
        documents_df, materialize_with_stats(contaminated_df, spill_to_parquet)
    )
    return flagged_df.where(F.isnull("is_leak")).select("document.*")


def _find_matching_windows(
    documents_df: DataFrame, benchmark_df: DataFrame, window_words: int, ngram_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the winnowed documents and their windows that exactly match a benchmark window."""

    def is_item_window(
        words: WordIndex, size: int, fingerprints: np.ndarray
    ) -> np.ndarray:
        return (
            np.minimum(words.counts, window_words)[words.owners[: len(fingerprints)]]
            == size
        )

    winnowed_item = _winnow(range(1, window_words + 1), ngram_size, is_item_window)
    item_windows_df = _expand_windows(
        benchmark_df.select("item_id", F.inline(winnowed_item["stretches"]))
    )
    item_windows_df = item_windows_df.select(
        "fingerprint", "size", "window", "item_id"
    ).distinct()
    item_windows = materialize_with_stats(
        item_windows_df, spill_to_parquet, sizes=F.collect_set("size")
    )
    fingerprints = materialize_with_stats(
        item_windows.rows.select("fingerprint").distinct(), spill_to_parquet
    )

    # On a clean corpus, the Bloom filter drops nearly all fingerprints before the shuffle.
    bloom_filter = build_bloom_filter(fingerprints)
    window_sizes = item_windows.metrics["sizes"] or [window_words]
    winnowed_document = _winnow(
        window_sizes,
        ngram_size,
        lambda _, __, hashes: might_contain(bloom_filter.value, hashes),
    )
    winnowed_df = documents_df.select(
        *document_key(), winnowed_document.alias("winnowed")
    )
    winnowed_df = spill_to_parquet(winnowed_df.select(*DOCUMENT_KEY, "winnowed.*"))

    spans_df = winnowed_df.select(*DOCUMENT_KEY, F.inline("stretches"))
    fingerprint_keys = {"fingerprint": "fingerprint"}
    hot_keys = HotKeyConfig(
        spans_df.select(*fingerprint_keys), [*DOCUMENT_KEY, "start"]
    )
    candidates_df = join_lookup(
        spans_df, fingerprints, fingerprint_keys, {}, "left_semi", hot=hot_keys
    )
    exact_match_keys = {**fingerprint_keys, "window": "window"}
    return winnowed_df, join_lookup(
        _expand_windows(candidates_df),
        item_windows,
        exact_match_keys,
        {"item_id": "item_id"},
        "inner",
    )


def _winnow(
    window_sizes: Sequence[int], ngram_size: int, predicate: _WindowPredicate
) -> Column:
    """Return a text's fingerprints that pass `predicate`, with the `words` their windows cover."""

    def winnow_chunk(texts: pa.Array) -> pa.Array:
        words = WordIndex(pc.ascii_lower(texts), _WORD_BYTES)
        span_matrix = np.hstack(
            [
                _fingerprint_spans(words, size, ngram_size, predicate)
                for size in window_sizes
            ]
        )
        fingerprints, starts, span_window_sizes, lengths = span_matrix[
            :, np.argsort(span_matrix[1])
        ]
        text_indices = words.owners[starts]
        span_words = to_list_array(
            words.spelled(concat_ranges(starts, lengths)), lengths
        )
        spans = pa.StructArray.from_arrays(
            [
                fingerprints,
                starts - words.firsts[text_indices],
                span_window_sizes,
                span_words,
            ],
            ["fingerprint", "start", "size", "words"],
        )
        spans_per_text = to_list_array(
            spans, np.bincount(text_indices, minlength=len(texts))
        )
        return pa.StructArray.from_arrays(
            [words.counts, spans_per_text], ["n_words", "stretches"]
        )

    @F.arrow_udf(_WINNOWED_SCHEMA)
    def winnow(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [winnow_chunk(chunk) for _, chunk in chunk_texts(texts)]
        )

    return winnow(sanitize_text())


def _fingerprint_spans(
    words: WordIndex, window_size: int, ngram_size: int, predicate: _WindowPredicate
) -> np.ndarray:
    """Return a matrix with one column per run of consecutive windows that share a fingerprint.

    The rows are the fingerprint, start index, window size and span length in words.
    """
    effective_ngram_size = min(ngram_size, window_size)
    fingerprints = mix64(
        sliding_reduce(
            np.minimum,
            words.gram_hashes(effective_ngram_size),
            window_size - effective_ngram_size + 1,
        )
        + window_size
    )
    in_bounds = words.remaining[: len(fingerprints)] >= window_size
    starts = np.flatnonzero(in_bounds & predicate(words, window_size, fingerprints))
    selected_fingerprints = fingerprints[starts].view(np.int64)
    run_keys = [
        selected_fingerprints,
        words.owners[starts],
        starts - np.arange(len(starts)),
    ]
    run_starts = np.flatnonzero(np.diff(run_keys, prepend=-1).any(axis=0))
    lengths = np.diff(run_starts, append=len(starts)) + window_size - 1
    return np.stack(
        [
            selected_fingerprints[run_starts],
            starts[run_starts],
            np.full(len(run_starts), window_size),
            lengths,
        ]
    )


def _expand_windows(spans_df: DataFrame) -> DataFrame:
    """Explode each fingerprint span into one row per window, with its `start`, `end` and text."""
    size = F.col("size").cast("int")
    window_texts = F.transform(
        F.sequence(F.lit(1), F.array_size("words") - size + 1),
        lambda position: F.array_join(F.slice("words", position, size), " "),
    )
    windows_df = spans_df.select(
        "*", F.posexplode(window_texts).alias("shift", "window")
    )
    start = F.col("start") + F.col("shift")
    return windows_df.withColumns({"start": start, "end": start + size}).drop(
        "words", "shift"
    )


def build_bloom_filter(fingerprints: Measured) -> Broadcast:
    num_cells = min(2 << fingerprints.count.bit_length(), _MAX_FILTER_CELLS)
    cell_index = F.shiftright("fingerprint", _CELL_SHIFT).bitwiseAND(num_cells - 1)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(fingerprint >> {shift} & 63))" for shift in _BIT_SHIFTS
    )
    nonzero_cells = (
        fingerprints.rows.groupBy(cell_index)
        .agg(F.bit_or(F.expr(bitmask_sql)))
        .toArrow()
    )
    cells = np.zeros(num_cells, np.int64)
    cells[nonzero_cells[0].to_numpy()] = nonzero_cells[1].to_numpy()
    return fingerprints.rows.sparkSession.sparkContext.broadcast(cells.view(np.uint64))


def might_contain(cells: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    cell_values = cells.take(
        (fingerprints >> _CELL_SHIFT & len(cells) - 1).view(np.int64)
    )
    bits = [cell_values >> (fingerprints >> shift & 63) for shift in _BIT_SHIFTS]
    return np.bitwise_and.reduce(bits) & 1 == 1
