"""Score documents with byte-level prediction by partial matching (PPM) and a unigram baseline.

The model is a trie of byte contexts, stored as one table per depth. A byte is predicted by the
longest context in which it was observed. Each longer context backs off through an escape, which
takes half a count from every distinct byte observed there (method D). Those bytes are then excluded
from the shorter contexts. See Moffat, "Implementing the PPM Data Compression Scheme", and Howard,
"The Design and Analysis of Efficient Lossless Data Compression Systems".
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.tables import sanitize_text
from tripmart.llm.token_sums import Tokenization, count_tokens, sum_over_tokens
from tripmart.llm.words import chunk_texts
from tripmart.operators.materialize import spill_to_parquet

# This byte never occurs in UTF-8, so it serves as both start padding and the end-of-text marker.
_DOCUMENT_SEPARATOR = b"\xff"
_ALPHABET_SIZE = 256

# A context and its next byte are packed into one positive long, oldest byte most significant.
_MAX_ORDER = 6


def score_documents(
    documents: DataFrame,
    is_training: Column,
    order: int = 5,
    broadcast_limit: int = 1 << 19,
) -> DataFrame:
    """Score every document with models trained on the rows where `is_training` is true.

    Each text is split on ASCII whitespace, lower-cased (A to Z only) and given an end marker.
    `score` is its log10 probability given contexts of up to `order` bytes, and `bits_per_byte` is
    its code length per byte, counting one byte between words and one for the end marker.
    `base_score` is its log10 probability under a word unigram model with add-one smoothing, trained
    on `train_tokens` tokens. `n_known` of the text's `n_tokens` are in that model's vocabulary.

    A null or empty text has only the end marker. Duplicate rows each count in training and get the
    same score, regardless of id. Without training rows all bytes are equally likely. The models are
    not pruned; `broadcast_limit` only bounds how much of each is broadcast.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"The order must be from 0 to {_MAX_ORDER}")
    training_flag = F.coalesce(is_training, F.lit(False)).alias("is_training")
    texts = documents.select("doc_id", training_flag, sanitize_text().alias("text"))
    word_tokenizer = Tokenization(_words, "binary")
    ngram_tokenizer = Tokenization(partial(_extract_ngrams, order=order), "long")

    vocabulary = count_tokens(texts, word_tokenizer)
    is_known = F.col("count") > 0
    train_tokens, vocab_size = vocabulary.agg(
        F.zeroifnull(F.sum("count")), F.count_if(is_known)
    ).first()
    unigrams = vocabulary.withColumns(
        {
            "n_tokens": F.lit(1),
            "n_known": is_known.cast("int"),
            "log_counts": F.log10(F.col("count") + 1),
        }
    )
    ngram_scores = spill_to_parquet(
        compute_log_probabilities(count_tokens(texts, ngram_tokenizer), order)
    )
    models = [
        (word_tokenizer, unigrams.drop("count")),
        (ngram_tokenizer, ngram_scores.withColumn("n_bytes", F.lit(1))),
    ]

    base_score = F.col("log_counts") - F.col("n_tokens") * math.log10(
        train_tokens + vocab_size + 1
    )
    return sum_over_tokens(texts, models, broadcast_limit).select(
        "doc_id",
        F.col("n_tokens").cast("long"),
        F.col("n_known").cast("long"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        "score",
        (-F.col("score") * math.log2(10) / F.col("n_bytes")).alias("bits_per_byte"),
    )


def compute_log_probabilities(ngram_counts: DataFrame, order: int) -> DataFrame:
    """Replace each `token`'s training `count` with `score`, the log10 probability of its last byte.

    The trie is built from the root down. At each depth, a byte's probability is its `weight`
    divided by its context's `total`. A context has at most 256 next bytes and extends to at most
    256 longer contexts, so neither the windows nor the joins can have a hot key.
    """
    count = F.col("count")
    is_seen = F.col("count") > 0
    context_window = Window.partitionBy(F.shiftright("token", 8))
    lower_order = None
    for depth in range(order + 1):
        nodes = ngram_counts.groupBy(_token_suffix(depth + 1).alias("token")).agg(
            F.sum("uses").alias("uses"), F.sum(count).alias("count")
        )
        if lower_order is None:
            nodes = nodes.withColumns(
                {"weight": F.lit(1.0), "total": F.lit(_ALPHABET_SIZE)}
            )
        else:
            nodes = nodes.join(lower_order, _token_suffix(depth) == F.col("suffix"))
        context_count = F.sum(count).over(context_window)
        escape_count = F.count_if(is_seen).over(context_window) / 2
        excluded_weight = F.sum(F.when(is_seen, F.col("weight"))).over(context_window)
        backoff_weight = (
            escape_count * F.col("weight") / (F.col("total") - excluded_weight)
        )
        nodes = nodes.withColumns(
            {
                "weight": F.when(is_seen, count - 0.5).otherwise(
                    F.coalesce(backoff_weight, "weight")
                ),
                "total": F.when(context_count > 0, context_count).otherwise(
                    F.col("total")
                ),
            }
        )
        lower_order = nodes.select(F.col("token").alias("suffix"), "weight", "total")
    return nodes.select(
        "token", "uses", F.log10(F.col("weight") / F.col("total")).alias("score")
    )


def _token_suffix(num_bytes: int) -> Column:
    return F.col("token").bitwiseAND(_ALPHABET_SIZE**num_bytes - 1)


def _normalise_texts(
    texts: pa.Array, chunk_bytes: int
) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Yield chunks of row indices and their texts, lower-cased and with whitespace collapsed."""
    for first_row, chunk in chunk_texts(texts.cast(pa.large_binary()), chunk_bytes):
        normalised = [b" ".join(text.lower().split()) for text in chunk.to_pylist()]
        yield np.arange(
            first_row, first_row + len(normalised), dtype=np.int32
        ), normalised


def _words(texts: pa.Array, chunk_bytes: int) -> Iterator[tuple[np.ndarray, pa.Array]]:
    for row_indices, normalised in _normalise_texts(texts, chunk_bytes):
        terminated = pa.array(
            [
                text + b" " + _DOCUMENT_SEPARATOR if text else _DOCUMENT_SEPARATOR
                for text in normalised
            ]
        )
        words = pc.split_pattern(terminated, " ")
        yield np.repeat(row_indices, words.value_lengths()), words.flatten()


def _extract_ngrams(
    texts: pa.Array, chunk_bytes: int, order: int
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    for row_indices, normalised in _normalise_texts(texts, chunk_bytes):
        sizes = np.array([len(text) + 1 for text in normalised])
        stream = bytes(7) + _DOCUMENT_SEPARATOR.join(normalised) + _DOCUMENT_SEPARATOR
        sliding_windows = np.ndarray(len(stream) - 7, ">i8", stream, strides=(1,))
        ngram_rows = np.repeat(row_indices, sizes)
        text_offsets = np.cumsum(sizes) - sizes
        for start in range(0, len(ngram_rows), 2 * chunk_bytes):
            ngrams = (
                sliding_windows[start : start + 2 * chunk_bytes]
                & _ALPHABET_SIZE ** (order + 1) - 1
            )
            for byte_index in range(order):
                positions = text_offsets[sizes > byte_index] + byte_index - start
                padding_mask = _ALPHABET_SIZE ** (order + 1) - _ALPHABET_SIZE ** (
                    byte_index + 1
                )
                ngrams[
                    positions[(positions >= 0) & (positions < len(ngrams))]
                ] |= padding_mask
            yield ngram_rows[start : start + len(ngrams)], pa.array(ngrams)
