from random import Random

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import row_multiset, min_component_ids
from tripmart.llm.components import connected_components
from tripmart.llm.words import WordIndex, chunk_texts
from tripmart.operators.materialize import materialize_with_stats, spill_to_parquet

TEXTS = st.lists(st.text("ab é\n\0", max_size=40), min_size=1, max_size=8)


@given(TEXTS)
def test_words_are_split_and_hashed_by_content(texts):
    words = WordIndex(pa.array(["skipped", *texts]).slice(1))
    expected = [(row, word) for row, text in enumerate(texts) for word in text.split()]
    tokens = words.spelled(words.owners.argsort(kind="stable")).to_pylist()
    assert list(zip(words.owners, tokens, strict=True)) == expected
    bigrams = list(zip(tokens, tokens[1:], strict=False))
    hashed_bigrams = set(zip(bigrams, words.gram_hashes(2), strict=True))
    assert len(hashed_bigrams) == len(set(bigrams)) == len(set(words.gram_hashes(2)))


@given(TEXTS, st.integers(1, 60))
def test_chunks_cover_all_texts(texts, max_bytes):
    chunks = [chunk.to_pylist() for _, chunk in chunk_texts(pa.array(texts), max_bytes)]
    assert sum(chunks, []) == texts
    assert all(
        len(chunk) == 1 or len("".join(chunk).encode()) <= max_bytes for chunk in chunks
    )


def test_finds_components_of_permuted_chain_star_and_pairs(spark):
    chain = Random(1).sample(range(600), 600)
    edges = list(zip(chain, chain[1:], strict=False))
    edges += [(999, leaf) for leaf in range(600, 900)] + [
        (n, n + 1) for n in range(900, 998, 2)
    ]
    edges_df = spark.createDataFrame(edges, "node long, other long").repartition(5)
    roots = min_component_ids(range(1000), edges)
    result_df = connected_components(
        materialize_with_stats(edges_df, spill_to_parquet)
    ).rows
    assert row_multiset(result_df, "node", "root") == {
        (n, roots[n]): 1 for n in range(1000) if n != 998
    }
