import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    row_multiset,
    edge_case_documents,
    generate_text,
    sample,
    table,
)
from tests.support.compare import collect_rows
from tripmart.llm import queries
from tripmart.llm.repeats import RepeatRules, remove_repeats, deduplicate_document_text


def remove_spans(text, spans):
    for span in reversed(spans):
        text = text[: span["start"]] + text[span["end"] :]
    return text


def duplicate_line_word_offsets(rows):
    """Map each document ID to the start offsets of words in previously seen lines."""
    seen, offsets = set(), {}
    for doc_id, text in sorted(rows):
        offsets[doc_id] = set()
        for line in re.finditer(r".+", text):
            if (line_key := tuple(line[0].lower().split())) in seen:
                offsets[doc_id] |= word_starts(text, *line.span())
            seen.add(line_key)
    return offsets


def word_starts(text, start, end):
    return {start + word.start() for word in re.finditer(r"\S+", text[start:end])}


def test_query_removes_all_duplicate_lines_found_by_sequential_reference(
    spark, sample_dir
):
    originals = dict(sample(sample_dir, "documents", "doc_id", "text"))
    remaining_offsets = duplicate_line_word_offsets(originals.items())
    assert any(remaining_offsets.values())
    for row in collect_rows(queries.repeats_removed(spark, sample_dir)):
        for span in row["removed_spans"]:
            remaining_offsets[row["doc_id"]] -= word_starts(
                originals[row["doc_id"]], **span
            )
    assert not any(remaining_offsets.values())


def test_removes_short_duplicate_lines_and_documents_but_keeps_common_phrases(spark):
    phrase = generate_text("stock", 20).split()
    rows = [
        (1, f"Hello\none {' '.join(phrase)}"),
        (2, f"two {' '.join(phrase)}\nHELLO"),
    ]
    rows.append((3, rows[0][1]))
    # Substrings of an earlier, longer line do not count as duplicate lines.
    substring_rows = [(10 + i, " ".join(phrase[i : i + 8])) for i in range(13)]
    actual = row_multiset(
        deduplicate_document_text(table(spark, "documents", rows + substring_rows)),
        "doc_id",
        "text",
    )
    assert actual == Counter([rows[0], (2, f"two {' '.join(phrase)}"), *substring_rows])


def test_line_deduplication_matches_sequential_reference(spark, sample_dir):
    rows = sorted(sample(sample_dir, "documents", "doc_id", "text"))
    seen, expected = set(), {}
    for doc_id, text in rows:
        expected[doc_id] = []
        for line in filter(str.strip, text.split("\n")):
            if (line_key := tuple(line.lower().split())) not in seen:
                seen.add(line_key)
                expected[doc_id].append(line.strip())
    rules = RepeatRules(min_words=1, phrases=False)
    actual = row_multiset(
        remove_repeats(table(spark, "documents", rows), rules), "doc_id", "text"
    )
    assert {
        doc_id: re.findall(r"\S(?:.*\S)?", text) for doc_id, text in actual
    } == expected


def test_query_removes_all_long_duplicates_and_preserves_unique_text(spark, sample_dir):
    originals = dict(sample(sample_dir, "documents", "doc_id", "text"))
    actual = sorted(
        collect_rows(queries.repeats_removed(spark, sample_dir)),
        key=lambda r: r["doc_id"],
    )
    assert [row["doc_id"] for row in actual] == sorted(originals)
    word_counts = Counter(" ".join(originals.values()).lower().split())
    seen_ngrams = set()
    duplicate_offsets = duplicate_line_word_offsets(originals.items())
    for row in actual:
        original = originals[row["doc_id"]]
        assert remove_spans(original, row["removed_spans"]) == row["text"]
        assert row["removed_chars"] == len(original) - len(row["text"])
        for span in row["removed_spans"]:
            removed = original[span["start"] : span["end"]].lower().split()
            assert (
                len(removed) >= 40
                or word_starts(original, **span) <= duplicate_offsets[row["doc_id"]]
            )
            assert removed and all(word_counts[word] > 1 for word in removed)
        words = row["text"].split()
        doc_ngrams = {tuple(words[i : i + 50]) for i in range(len(words) - 49)}
        assert not doc_ngrams & seen_ngrams
        seen_ngrams |= doc_ngrams


@pytest.mark.usefixtures("without_broadcasts")
def test_inline_duplicate_passage_is_kept_only_in_first_document(spark):
    passage = " ".join(f"wört{i}" for i in range(50))
    rows = [
        (i, f"{generate_text(i, i)} é{i} {passage} {i} {generate_text(str(i), 30)}")
        for i in range(1, 200)
    ]
    actual = dict(
        row_multiset(
            remove_repeats(table(spark, "documents", rows)), "doc_id", "text"
        ).keys()
    )
    assert actual[1] == rows[0][1]
    for doc_id, text in rows[1:]:
        assert actual[doc_id].count("wört") <= 10
        assert re.sub(r"wört\d+ ", "", actual[doc_id]) == re.sub(r"wört\d+ ", "", text)


def test_duplicate_passage_is_removed_at_exact_boundaries(spark):
    rows, expected = [], Counter()
    for size in range(36, 60):
        passage = generate_text(f"passage {size}", size)
        # The earliest document has fragments from near both ends, excluding the boundary words.
        words = passage.split()
        fragments = " ".join([*words[1:14], f"between{size}", *words[-14:-1]])
        first, duplicate = (f"{tag}{size} {passage} {size}{tag}" for tag in "ab")
        deduped = f"b{size} {size}b" if size >= 40 else duplicate
        for text, expected_text in (
            (fragments, fragments),
            (first, first),
            (duplicate, deduped),
        ):
            expected[len(rows), expected_text] += 1
            rows.append((len(rows), text))
    actual = row_multiset(
        remove_repeats(table(spark, "documents", rows)), "doc_id", "text"
    )
    assert actual == expected


def test_paragraph_matching_ignores_case_and_line_breaks(spark):
    rows = [
        (1, "Ça va\nbien\n\nfirst"),
        (2, "😀 own\n\nçA  VA bien\r\n\r\nlast"),
        (3, "ça va\n\nx"),
    ]
    rules = RepeatRules("paragraph", min_words=1, phrases=False)
    actual = collect_rows(
        remove_repeats(table(spark, "documents", rows), rules).orderBy("doc_id")
    )
    assert [row["text"] for row in actual] == [rows[0][1], "😀 own\n\nlast", rows[2][1]]
    assert actual[1]["removed_spans"] == [{"start": 7, "end": 22}]


def test_edge_case_rows_without_repeats_are_unchanged(spark):
    result_df = remove_repeats(table(spark, "documents", edge_case_documents()))
    assert row_multiset(result_df, "doc_id", "text") == Counter(edge_case_documents())


def test_drops_emptied_documents_and_ranks_null_ids_last(spark):
    line = generate_text(1, 45)
    rows = [
        (None, f"own\n{line}", "en", "web", 0),
        (7, line, "en", "web", 1),
        (8, line.upper()),
    ]
    deduped_df = deduplicate_document_text(table(spark, "documents", rows))
    assert row_multiset(deduped_df, "doc_id", "text", "n_chars") == {
        (7, line, 1): 1,
        (None, "own", 3): 1,
    }
