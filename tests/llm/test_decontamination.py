import re
from collections import Counter, defaultdict
from random import Random

import pytest

from tests.llm.corpus import edge_case_documents, generate_text, run_sql, table
from tests.support.compare import assert_same_rows, collect_rows
from tripmart.llm import plain_sql, queries
from tripmart.llm.decontamination import find_contamination


def split_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(documents, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for i in range(max(len(words) - 9, 1) if words else 0):
            ngram_index[tuple(words[i : i + 10])].add(item_id)
    for doc_id, text in documents:
        words = split_words(text)
        hits = set()
        item_ids = set()
        for size in set(map(len, ngram_index)):
            for i in range(len(words) - size + 1):
                if (ngram := tuple(words[i : i + size])) in ngram_index:
                    hits.update(range(i, i + size))
                    item_ids |= ngram_index[ngram]
        yield doc_id, len(words), len(hits), tuple(sorted(hits)), tuple(
            sorted(item_ids - {None})
        )


def assert_equals_brute_force(spark, documents, items):
    result_df = find_contamination(
        table(spark, "documents", documents), table(spark, "benchmark", items)
    )
    actual = Counter()
    for row in collect_rows(result_df):
        hits = tuple(
            i for span in row["spans"] for i in range(span["start"], span["end"])
        )
        actual[
            row["doc_id"], row["n_words"], row["n_hit"], hits, tuple(row["item_ids"])
        ] += 1
    assert actual == Counter(brute_force_contamination(documents, items))
    return sum(row[2] > 0 for row in actual)


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(plain_sql.BENCHMARK_CONTAMINATION, sample_dir)
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(
        collect_rows(queries.benchmark_contamination(spark, sample_dir)), expected
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_handles_ties_and_near_matches_with_two_word_vocabulary(spark):
    rng = Random(3)

    def random_text(num_words):
        return " ".join(rng.choices(["x", "Y,"], [3, 1], k=num_words))

    items = [
        (item_id, random_text(size)) for item_id, size in enumerate([7, 9, 10, 11, 25])
    ]
    documents = [(doc_id, random_text(rng.randrange(60))) for doc_id in range(300)]
    assert (
        50 < assert_equals_brute_force(spark, documents, [*items, (9, "x " * 12)]) < 300
    )


def test_edge_case_documents_and_benchmark_items(spark):
    long_text = generate_text("long", 200_000).split()
    items = [
        (1, None),
        (2, "?!"),
        (3, "ONE"),
        (3, "two-words"),
        (None, generate_text("twice", 12)),
    ]
    items += [(4, " ".join(long_text[-10:]))] * 2 + [
        (5, "École"),
        (6, generate_text("no id", 60)),
    ]
    assert assert_equals_brute_force(spark, edge_case_documents(), items) == 6


def test_empty_benchmark_or_corpus(spark):
    assert assert_equals_brute_force(spark, [(1, "some words")], []) == 0
    assert assert_equals_brute_force(spark, [], [(1, "some words")]) == 0
