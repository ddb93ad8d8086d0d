import math
import os
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import edge_case_documents, generate_text, sample, table
from tests.support.compare import assert_same_rows, collect_rows
from tripmart.llm import queries
from tripmart.llm.ppm import compute_log_probabilities, score_documents


def split_words(text):
    return (text or "").encode().lower().split()


def count_ngrams(text, order):
    padded = b"\xff" * order + b" ".join(split_words(text)) + b"\xff"
    return Counter(padded[i : i + order + 1] for i in range(len(padded) - order))


def sequential_scores(rows, is_training, order):
    """Score documents with a reference implementation of standard PPM with symbol exclusion."""
    trie = defaultdict(Counter)
    token_counts = Counter()
    ngram_counts = Counter()
    for doc_id, text in rows:
        if is_training(doc_id):
            token_counts.update([*split_words(text), None])
            ngram_counts.update(count_ngrams(text, order))
    for ngram, count in ngram_counts.items():
        for start in range(order + 1):
            trie[ngram[start:-1]][ngram[-1]] += count

    @cache
    def log_probability(ngram):
        excluded, escape_prob = set(), 1.0
        for counts in filter(
            None, (trie.get(ngram[start:-1]) for start in range(order + 1))
        ):
            total = (
                sum(counts[symbol] - 0.5 for symbol in counts.keys() - excluded)
                + len(counts) / 2
            )
            if ngram[-1] in counts:
                return math.log10(escape_prob * (counts[ngram[-1]] - 0.5) / total)
            escape_prob, excluded = (
                escape_prob * len(counts) / 2 / total,
                excluded | counts.keys(),
            )
        return math.log10(escape_prob / (256 - len(excluded)))

    train_tokens = token_counts.total()
    for doc_id, text in rows:
        doc_tokens = [*split_words(text), None]
        yield {
            "doc_id": doc_id,
            "n_tokens": len(doc_tokens),
            "n_known": sum(token in token_counts for token in doc_tokens),
            "train_tokens": train_tokens,
            "base_score": sum(
                math.log10(
                    (token_counts[t] + 1) / (train_tokens + len(token_counts) + 1)
                )
                for t in doc_tokens
            ),
            "score": sum(
                log_probability(ngram) * n
                for ngram, n in count_ngrams(text, order).items()
            ),
        }


def test_query_matches_sequential_reference(spark, sample_dir):
    def is_training(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 7 != 2

    rows = sample(sample_dir, "documents", "doc_id", "text")
    expected = [
        {**row, "held_out": not is_training(row["doc_id"])}
        for row in sequential_scores(rows, is_training, 5)
    ]
    result_df = queries.language_model_scores(spark, sample_dir).drop("bits_per_byte")
    assert_same_rows(collect_rows(result_df), expected)


def test_model_outperforms_unigram_baseline_on_held_out_text(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    held_out_df = queries.language_model_scores(spark, data_dir).where("held_out")
    score, base_score = held_out_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert base_score < score < 0


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    ("order", "looked_up", "below"), [(2, 50, 910), (6, 0, 910), (0, 9, 0)]
)
def test_edge_case_scores_match_reference_for_any_lookup_size(
    spark, order, looked_up, below
):
    rows = [
        (1, generate_text(1, 400)),
        *(row for row in edge_case_documents() if order < 6 or row[0] != 910),
    ]
    result_df = score_documents(
        table(spark, "documents", rows), F.col("doc_id") < below, order, looked_up
    )
    expected = sequential_scores(
        rows, lambda doc_id: doc_id is not None and doc_id < below, order
    )
    assert_same_rows(collect_rows(result_df.drop("bits_per_byte")), list(expected))


def test_probabilities_sum_to_one_for_each_context(spark):
    counts = count_ngrams("abracadabra abba cab", 2)
    contexts = (b"ab", b"zb", b"zz")
    ngrams = counts.keys() | {
        context + bytes([byte]) for context in contexts for byte in range(256)
    }
    rows = [(int.from_bytes(ngram), 1, counts[ngram]) for ngram in ngrams]
    scores = compute_log_probabilities(
        spark.createDataFrame(rows, ["token", "uses", "count"]), 2
    )
    totals = dict(
        scores.groupBy(F.shiftright("token", 8))
        .agg(F.sum(F.pow(10, "score")))
        .collect()
    )
    assert [totals[int.from_bytes(context)] for context in contexts] == pytest.approx(
        [1, 1, 1]
    )


def test_empty_input(spark):
    assert score_documents(table(spark, "documents", []), F.lit(True)).isEmpty()
