from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import row_multiset, edge_case_documents, sample, table
from tripmart.operators.materialize import spill_to_parquet
from tripmart.session import run_concurrently

FILTERS = [stage for _, stage in corpus_pipeline.STAGES[:-1]]


def test_each_stage_detects_its_injected_case_and_preserves_clean_documents(
    spark, sample_dir
):
    sample_rows = sample(sample_dir, "documents", "doc_id", "text")
    positive_ids = {
        doc_id
        for doc_id, label in sample(sample_dir, "labels", "doc_id", "quality")
        if label
    }
    # Reverse the words of high-quality documents to get same-quality text with no shared passages.
    texts = sorted(
        {
            text
            for doc_id, text in sample_rows
            if doc_id in positive_ids and len(text) > 3000
        }
    )
    reversed_docs = [text.split()[::-1] for text in texts[:: len(texts) // 6]]
    passage = reversed_docs[0][:60]
    item = sample(sample_dir, "benchmark", "text")[0][0].split()[:12]
    cases = {
        "clean": reversed_docs[1],
        "junk": ["CHEAP!!"] * 200,
        "copy": reversed_docs[1],
        "first": reversed_docs[2][:100] + passage + reversed_docs[2][100:],
        "second": reversed_docs[3][:50] + passage + reversed_docs[3][50:],
        "leak": reversed_docs[4] + item,
    }
    rows = [
        (10**6 + n, " ".join(words), "en", name)
        for n, (name, words) in enumerate(cases.items())
    ]
    docs = table(spark, "documents", sample_rows + rows)
    expected = {row[3]: row[1] for row in rows}
    for stage, case_name in zip(
        FILTERS, ["junk", "copy", "second", "leak"], strict=True
    ):
        docs = spill_to_parquet(stage(spark, docs, sample_dir))
        actual = dict(
            row_multiset(docs.where("doc_id >= 1000000"), "source", "text").keys()
        )
        del expected[case_name]
        if case_name == "second":
            assert (
                len(reversed_docs[3])
                <= len(actual[case_name].split())
                <= len(reversed_docs[3]) + 10
            )
            expected[case_name] = actual[case_name]
        assert actual == expected


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("rows", [edge_case_documents(), []], ids=["odd", "empty"])
def test_stages_handle_edge_case_rows_and_preserve_schema(spark, sample_dir, rows):
    docs = table(
        spark, "documents", [(doc_id and doc_id + 10**6, text) for doc_id, text in rows]
    )
    docs = docs.withColumn("odd.name", docs["doc_id"])
    tasks = (
        lambda stage=stage: stage(spark, docs, sample_dir)
        for _, stage in corpus_pipeline.STAGES
    )
    quality_df, deduped_df, trimmed_df, clean_df, packed_df = run_concurrently(
        spark, *tasks
    )
    input_rows = row_multiset(docs, "*")
    assert all(
        df.dtypes == docs.dtypes
        for df in (quality_df, deduped_df, trimmed_df, clean_df)
    )
    assert (
        row_multiset(quality_df, "*")
        == row_multiset(trimmed_df, "*")
        == row_multiset(clean_df, "*")
        == input_rows
    )
    blank_duplicates = {
        row
        for row in input_rows
        if not (row[1] or "").strip() and row[0] != 10**6 + 900
    }
    assert row_multiset(deduped_df, "*") == Counter(
        input_rows.keys() - blank_duplicates
    )
    assert packed_df.where("start = 0").count() == len(rows)


def test_end_to_end_packs_high_quality_and_drops_low_quality_documents(
    spark, sample_dir, tmp_path
):
    pieces = list(
        row_multiset(
            corpus_pipeline.run(spark, sample_dir), "doc_id", "length"
        ).elements()
    )
    packed_ids = {doc_id for doc_id, _ in pieces}
    labels = sample(sample_dir, "labels", "doc_id", "quality")
    packed_by_label = Counter(label for doc_id, label in labels if doc_id in packed_ids)
    assert packed_by_label[0] == 0 and packed_by_label[1] > 0.8 * sum(
        label for _, label in labels
    )

    corpus_pipeline.write_sequences(spark, sample_dir, f"{tmp_path}/sequences")
    written_df = spark.read.parquet(f"{tmp_path}/sequences").selectExpr(
        "explode(piece_lengths)"
    )
    assert row_multiset(written_df, "*") == Counter((length,) for _, length in pieces)
