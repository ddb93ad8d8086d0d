"""Corpus-wide text deduplication by hashing lines or paragraphs.

Each unit is normalised to its lowercase words and hashed to a 64-bit digest. Digests are grouped
across the corpus to keep the first occurrence of each unit and remove the rest.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.decontamination import build_bloom_filter, might_contain
from tripmart.llm.spans import merge_spans
from tripmart.llm.tables import (
    DOCUMENT_KEY,
    document_key,
    sanitize_text,
    with_decisions,
)
from tripmart.llm.words import (
    CHUNK_BYTES,
    WordIndex,
    chunk_texts,
    mix64,
    sliding_reduce,
)
from tripmart.operators.joins import join_lookup
from tripmart.operators.materialize import materialize_with_stats, spill_to_parquet

# Minimum number of newlines between two words to start a new unit.
_NEWLINES_BY_UNIT = {"line": 1, "paragraph": 2}

# Phrases are word n-grams of this size. At least one starts in every `_PHRASE_STRIDE` words.
_PHRASE_WORDS = 8
_PHRASE_STRIDE = 6

_PHRASE_OCCURRENCE_SCHEMA = "doc_id long, text_hash long, fingerprint long, start int"


@dataclass(frozen=True)
class RepeatRules:
    """Configuration for duplicate text detection.

    `unit` is `line` or `paragraph`. Duplicates of a whole unit are removed regardless of length.

    A passage pasted into the middle of a line changes that line's digest, so `phrases` also treats
    word n-grams as units. To preserve common expressions, these are removed only where adjacent
    duplicates span at least `min_words` words. Phrases are selected by winnowing, and each merged
    span is then extended word by word at both ends. With the defaults, every duplicate passage of
    at least 40 words is removed in full.
    """

    unit: str = "line"
    min_words: int = 40
    phrases: bool = True


def remove_repeats(
    documents: DataFrame, rules: RepeatRules = RepeatRules()
) -> DataFrame:
    """Return each `doc_id` with its deduplicated `text`, `removed_chars` and `removed_spans`.

    Each span is a [`start`, `end`) range of code points in the original text and includes the
    whitespace on one side. Occurrences are ordered by id (nulls last), then text hash, then
    position. Rows with the same id and text are treated as one document and get the same result.
    Texts without duplicates, including null texts, are returned unchanged.
    """
    return _with_removal_results(documents, rules).select(
        "doc_id",
        F.coalesce("cut.text", "document.text").alias("text"),
        F.zeroifnull(F.length("document.text") - F.length("cut.text"))
        .cast("long")
        .alias("removed_chars"),
        F.coalesce("cut.spans", F.array()).alias("removed_spans"),
    )


def deduplicate_document_text(
    documents: DataFrame, rules: RepeatRules = RepeatRules()
) -> DataFrame:
    """Deduplicate text as in `remove_repeats`, preserving all input columns.

    Updates `n_chars` if present and drops documents whose words are all removed.
    """
    is_modified = F.isnotnull("cut.text")
    results = _with_removal_results(documents, rules).where(
        ~is_modified | F.col("cut.text").rlike(r"\S")
    )
    updated_doc = F.col("document").withField("text", F.col("cut.text"))
    if "n_chars" in documents.columns:
        length = F.length("cut.text").cast(documents.schema["n_chars"].dataType)
        updated_doc = updated_doc.withField("n_chars", length)
    output_doc = F.when(is_modified, updated_doc).otherwise(F.col("document"))
    return results.select(output_doc.alias("document")).select("document.*")


def find_repeated_spans(documents: DataFrame, rules: RepeatRules) -> DataFrame:
    """Return the spans to remove for each document key, as [`start`, `end`) word offsets."""
    texts = documents.select(*document_key(), sanitize_text().alias("text"))
    units = texts.mapInArrow(
        partial(_extract_units, rules=rules),
        "doc_id long, text_hash long, digest long, start int, end int, "
        "is_whole boolean, is_repeat boolean",
    )
    digest_window = Window.partitionBy("digest", "is_whole")
    rank_window = digest_window.orderBy(
        F.asc_nulls_last("doc_id"), "text_hash", "start"
    )
    ranked = units.withColumn(
        "is_repeat", F.col("is_repeat") | (F.rank().over(rank_window) > 1)
    )
    whole_units = F.collect_list(
        F.when(F.col("is_whole"), F.struct("start", "end"))
    ).alias("wholes")
    spans = merge_spans(ranked.where("is_repeat"), whole_units)
    length = F.col("end") - F.col("start")
    may_reach_min_words = length >= rules.min_words - 2 * (_PHRASE_STRIDE - 1)
    spans = spill_to_parquet(
        spans.where(may_reach_min_words | (F.array_size("wholes") > 0))
    )
    passages = spans.where(may_reach_min_words).drop("wholes")
    if rules.phrases:
        passages = merge_spans(
            passages.unionByName(_find_boundary_repeats(documents, texts, passages))
        )
    whole_unit_spans = spans.select(*DOCUMENT_KEY, F.inline("wholes"))
    return merge_spans(
        passages.where(length >= rules.min_words).unionByName(whole_unit_spans)
    )


def _find_boundary_repeats(
    documents: DataFrame, texts: DataFrame, spans: DataFrame
) -> DataFrame:
    """Return the spans of phrases that cross a span boundary and occur earlier in the corpus.

    A duplicate passage extends less than one stride past its span, or the span would include
    another phrase. Boundary phrases are looked up in all texts because a span's outermost phrase
    may first occur outside the passage.
    """
    affected = _with_span_boundaries(documents, spans).where(F.isnotnull("borders"))
    affected_texts = affected.select(
        *DOCUMENT_KEY, "borders", sanitize_text("document.text").alias("text")
    )
    boundary_phrases = spill_to_parquet(
        affected_texts.mapInArrow(_extract_boundary_phrases, _PHRASE_OCCURRENCE_SCHEMA)
    )
    join_keys = {"fingerprint": "fingerprint"}
    fingerprints = materialize_with_stats(
        boundary_phrases.select(*join_keys).distinct(), spill_to_parquet
    )
    occurrences = texts.mapInArrow(
        partial(_find_phrases, cells=build_bloom_filter(fingerprints)),
        _PHRASE_OCCURRENCE_SCHEMA,
    )
    position = F.struct(F.isnull("doc_id").alias("is_last"), *DOCUMENT_KEY, "start")
    first_occurrences = (
        occurrences.groupBy(*join_keys)
        .agg(F.min(position).alias("first"))
        .select(*join_keys, "first.*")
    )
    aliases = {name: f"first_{name}" for name in first_occurrences.columns[1:]}
    first_position = F.struct(
        *(F.col(alias).alias(name) for name, alias in aliases.items())
    )
    duplicates = join_lookup(
        boundary_phrases,
        materialize_with_stats(first_occurrences, spill_to_parquet),
        join_keys,
        aliases,
        "left_semi",
        where=first_position < position,
    )
    return duplicates.select(
        *DOCUMENT_KEY, "start", (F.col("start") + _PHRASE_WORDS).alias("end")
    )


def _with_span_boundaries(documents: DataFrame, spans: DataFrame) -> DataFrame:
    boundaries = F.sort_array(F.flatten(F.collect_list(F.array("start", "end")))).alias(
        "borders"
    )
    return with_decisions(
        documents,
        materialize_with_stats(
            spans.groupBy(*DOCUMENT_KEY).agg(boundaries), spill_to_parquet
        ),
    )


def _with_removal_results(documents: DataFrame, rules: RepeatRules) -> DataFrame:
    annotated = _with_span_boundaries(documents, find_repeated_spans(documents, rules))
    affected_text = F.when(F.isnotnull("borders"), sanitize_text("document.text"))
    return annotated.withColumn(
        "cut", F.explode(F.array(_remove_spans(affected_text, F.col("borders"))))
    )


def _extract_units(
    batches: Iterator[pa.RecordBatch], rules: RepeatRules
) -> Iterator[pa.RecordBatch]:
    """Yield each document's units. `is_whole` is true for lines and paragraphs, false for phrases.

    Only the first occurrence of a unit in each batch needs to be compared across batches.
    Duplicates detected locally are flagged immediately, merged into spans and given salted
    digests, so that very frequent lines do not cause partition skew.
    """
    for batch in batches:
        frequent_hashes = dict.fromkeys((True, False), np.zeros(0, np.uint64))
        for chunk in _chunks_by_rank(batch):
            words = WordIndex(pc.utf8_lower(chunk["text"]))
            for is_whole, starts, ends in _find_unit_boundaries(words, rules):
                hashes = words.span_hashes(starts, ends)
                seen_hashes = frequent_hashes[is_whole]
                digests, first_indices, counts = np.unique(
                    hashes, return_index=True, return_counts=True
                )
                candidates = np.sort(
                    first_indices[~np.isin(digests, seen_hashes, assume_unique=True)]
                )
                frequent_hashes[is_whole] = np.union1d(seen_hashes, digests[counts > 2])

                duplicate_spans = _merge_sorted_spans(
                    words, np.delete(starts, candidates), np.delete(ends, candidates)
                )
                salted_digests = mix64(
                    words.span_hashes(*duplicate_spans)
                    + duplicate_spans[0].astype(np.uint64)
                )
                starts, ends = np.append(
                    [starts[candidates], ends[candidates]], duplicate_spans, axis=1
                )
                text_indices = words.owners[starts]
                yield pa.record_batch(
                    {
                        **{
                            name: chunk[name].take(text_indices)
                            for name in DOCUMENT_KEY
                        },
                        "digest": np.append(hashes[candidates], salted_digests).view(
                            np.int64
                        ),
                        "start": (starts - words.firsts[text_indices]).astype(np.int32),
                        "end": (ends - words.firsts[text_indices]).astype(np.int32),
                        "is_whole": np.full(len(starts), is_whole),
                        "is_repeat": np.arange(len(starts)) >= len(candidates),
                    }
                )


def _chunks_by_rank(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Deduplicate and sort a batch by document key, then split it into chunks of bounded size."""
    keys = pa.table(
        {**{name: batch[name] for name in DOCUMENT_KEY}, "row": np.arange(len(batch))}
    )
    distinct = keys.group_by(list(DOCUMENT_KEY), use_threads=False).aggregate(
        [("row", "min")]
    )
    row_indices = distinct.sort_by([(name, "ascending") for name in DOCUMENT_KEY])[
        "row_min"
    ].to_numpy()
    chunk_ids = (
        np.cumsum(pc.binary_length(batch["text"]).to_numpy()[row_indices])
        // CHUNK_BYTES
    )
    return map(
        batch.take, np.split(row_indices, np.flatnonzero(np.diff(chunk_ids)) + 1)
    )


def _merge_sorted_spans(
    words: WordIndex, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each text. The spans must be sorted."""
    prev_max_end = np.append(-1, np.maximum.accumulate(ends))[:-1]
    group_starts = np.flatnonzero(
        (starts > prev_max_end) | (np.diff(words.owners[starts], prepend=-1) > 0)
    )
    return starts[group_starts], np.maximum.reduceat(ends, group_starts)


def _find_unit_boundaries(
    words: WordIndex, rules: RepeatRules
) -> Iterator[tuple[bool, np.ndarray, np.ndarray]]:
    """Yield `(is_whole, starts, ends)` per unit type, as word offsets with exclusive ends."""
    next_words = np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    is_boundary = (
        np.bincount(next_words, minlength=len(words) + 1)
        >= _NEWLINES_BY_UNIT[rules.unit]
    )
    is_boundary[words.firsts] = True
    boundaries = np.flatnonzero(is_boundary)
    yield True, boundaries[:-1], boundaries[1:]
    if rules.phrases:
        starts = _winnow_phrase_starts(words)
        yield False, starts, starts + _PHRASE_WORDS


def _winnow_phrase_starts(words: WordIndex) -> np.ndarray:
    """Return the offsets of the minimum-hash phrases in each window of `_PHRASE_STRIDE` phrases."""
    hashes = words.gram_hashes(_PHRASE_WORDS)
    window_mins = sliding_reduce(np.minimum, hashes, _PHRASE_STRIDE)
    if not len(window_mins):
        return np.zeros(0, np.int64)
    window_mins[
        words.remaining[: len(window_mins)] < _PHRASE_WORDS + _PHRASE_STRIDE - 1
    ] = 0
    max_window_mins = sliding_reduce(
        np.maximum, np.pad(window_mins, _PHRASE_STRIDE - 1), _PHRASE_STRIDE
    )
    return np.flatnonzero(hashes == max_window_mins)


def _extract_boundary_phrases(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the phrases that extend less than one stride past the span boundaries in `borders`."""
    offsets = np.arange(1, _PHRASE_STRIDE)
    for batch in batches:
        for first_row, texts in chunk_texts(batch["text"]):
            chunk = batch.slice(first_row, len(texts))
            words = WordIndex(pc.utf8_lower(texts))
            spans = chunk["borders"].flatten().to_numpy().reshape(-1, 2)
            span_counts = chunk["borders"].value_lengths().to_numpy() // 2
            text_indices = np.repeat(np.arange(len(chunk)), span_counts)[:, None]
            starts = np.hstack(
                [spans[:, :1] - offsets, spans[:, 1:] - _PHRASE_WORDS + offsets]
            )
            in_bounds = (starts >= 0) & (
                starts + _PHRASE_WORDS <= words.counts[text_indices]
            )
            starts = (starts + words.firsts[text_indices])[in_bounds]
            fingerprints = mix64(words.span_hashes(starts, starts + _PHRASE_WORDS))
            yield _build_phrase_batch(chunk, words, fingerprints, starts)


def _find_phrases(
    batches: Iterator[pa.RecordBatch], cells: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield the first occurrence per chunk of each phrase that passes the Bloom filter."""
    for batch in batches:
        for chunk in _chunks_by_rank(batch):
            words = WordIndex(pc.utf8_lower(chunk["text"]))
            hashes = mix64(words.gram_hashes(_PHRASE_WORDS))
            in_bounds = words.remaining[: len(hashes)] >= _PHRASE_WORDS
            starts = np.flatnonzero(in_bounds & might_contain(cells.value, hashes))
            fingerprints, first_indices = np.unique(hashes[starts], return_index=True)
            yield _build_phrase_batch(chunk, words, fingerprints, starts[first_indices])


def _build_phrase_batch(
    chunk: pa.RecordBatch,
    words: WordIndex,
    fingerprints: np.ndarray,
    starts: np.ndarray,
) -> pa.RecordBatch:
    text_indices = words.owners[starts]
    return pa.record_batch(
        {
            **{name: chunk[name].take(text_indices) for name in DOCUMENT_KEY},
            "fingerprint": fingerprints.view(np.int64),
            "start": (starts - words.firsts[text_indices]).astype(np.int32),
        }
    )


def _remove_spans(text: Column, boundaries: Column) -> Column:
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    result_type = pa.struct({"text": pa.string(), "spans": pa.list_(span_type)})

    @F.arrow_udf("text string, spans array<struct<start: long, end: long>>")
    def remove_batch_spans(texts: pa.Array, batch_boundaries: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), batch_boundaries.to_pylist(), strict=True)
        return pa.array(
            [_remove_word_spans(*pair) if pair[1] else {} for pair in pairs],
            result_type,
        )

    return remove_batch_spans(text, boundaries)


def _remove_word_spans(text: str, boundaries: list[int]) -> dict:
    """Remove word spans, keeping the whitespace on whichever side has more newlines."""
    data = text.encode()
    words = WordIndex(pa.array([text]))
    gap_starts = np.append(0, words.ends)
    gap_ends = np.append(words.starts, len(data))
    segments = []
    spans = []
    byte_offset = 0
    char_offset = 0
    for start_word, end_word in zip(boundaries[::2], boundaries[1::2], strict=True):
        newlines_before, newlines_after = (
            data.count(b"\n", gap_starts[i], gap_ends[i])
            for i in (start_word, end_word)
        )
        remove_leading_gap = start_word > 0 and (
            end_word == len(words) or newlines_after > newlines_before
        )
        start_byte, end_byte = (gap_starts if remove_leading_gap else gap_ends)[
            [start_word, end_word]
        ]
        segments.append(data[byte_offset:start_byte].decode())
        start_char = char_offset + len(segments[-1])
        byte_offset = end_byte
        char_offset = start_char + len(data[start_byte:end_byte].decode())
        spans.append({"start": start_char, "end": char_offset})
    return {"text": "".join(segments) + data[byte_offset:].decode(), "spans": spans}
