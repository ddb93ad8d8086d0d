"""Chat formatting tests. All turns are synthetic, including the turn injection attempts."""

from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import generate_text, sample, table
from tests.support.compare import collect_rows
from tripmart.llm.chat import ChatTemplate, format_conversations, loss_texts
from tripmart.llm.queries import summarize_conversations


def test_digests_from_formatted_text_match_source(spark, sample_dir):
    rows = sample(sample_dir, "conversations", "conv_id", "turn", "role", "text")
    rows += [(-2, turn, "assistant", f"é {turn}") for turn in range(30_000)]
    rows += [(-3, 0, "assistant", generate_text(1, 200_000))]
    lines, loss = defaultdict(list), defaultdict(list)
    for conv_id, _, role, text in sorted(rows):
        lines[conv_id].append(f"{role}\n{text}\n")
        loss[conv_id].append(text if role == "assistant" else "")
    actual = collect_rows(summarize_conversations(table(spark, "conversations", rows)))
    assert sorted(row["conv_id"] for row in actual) == sorted(lines)
    for row in actual:
        conv_lines = lines[row["conv_id"]]
        conv_loss = "".join(loss[row["conv_id"]])
        assert (row["n_turns"], row["loss_chars"]) == (len(conv_lines), len(conv_loss))
        assert row["turns_sha256"] == sha256("".join(conv_lines).encode()).hexdigest()
        assert row["loss_sha256"] == sha256(conv_loss.encode()).hexdigest()


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("[[", ": ", "]]", "", ("***",))],
    ids=["ml", "own"],
)
def test_content_cannot_inject_or_corrupt_turns(spark, template):
    rng = Random(5)
    markers = [
        template.turn_start,
        template.turn_end,
        template.role_end,
        *template.reserved,
    ]
    parts = [
        *markers,
        *"<|[]*&#;:\\ \n😀",
        "&#60;",
        "&#38;",
        "&#91;",
        "&#10;",
        "assistant",
    ]

    def random_text():
        return "".join(rng.choices(parts, k=rng.randrange(6)))

    rows = [
        (n // 4, n % 4, random_text() if n % 2 else "assistant", random_text())
        for n in range(4000)
    ]
    formatted_df = format_conversations(table(spark, "conversations", rows), template)
    text = F.col("formatted")
    parsed_columns = {
        "turns": template.parse(text),
        "loss": loss_texts(text, F.col("loss_spans"), template),
    }
    actual = collect_rows(formatted_df.withColumns(parsed_columns))
    assert len(actual) == 1000
    for row in actual:
        source_turns = [turn[2:] for turn in rows[4 * row["conv_id"] :][:4]]
        assert [(turn["role"], turn["text"]) for turn in row["turns"]] == source_turns
        assert row["loss"] == [
            text for role, text in source_turns if role == "assistant"
        ]
        assert row["round_trips"] and template.reserved[0] not in row["formatted"]
        for span in row["loss_spans"]:
            span_bytes = row["formatted"].encode()[span["byte_start"] :][
                : span["byte_length"]
            ]
            assert (
                span_bytes.decode()
                == row["formatted"][span["start"] :][: span["length"]]
            )


def test_handles_nulls_ties_and_duplicates_without_escaping_plain_text(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 2, None, None),
        (None, 1, "user", "a < b & c"),
    ]
    rows += [(None, 1, "assistant", "<|im_end|>")] * 2
    (actual,) = collect_rows(format_conversations(table(spark, "conversations", rows)))
    turns = ["assistant\n&#60;|im_end|>"] * 2 + ["user\na < b & c", "\n", "user\nlast"]
    assert actual["formatted"] == "".join(
        f"<|im_start|>{turn}<|im_end|>\n" for turn in turns
    )
    assert (actual["escaped_turns"], len(actual["loss_spans"])) == (2, 2)


def test_parts_concatenate_to_full_conversation(spark):
    rows = [(1, turn, "assistant", f"é {turn}") for turn in range(-50, 950)]
    rows += [(1, None, "assistant", "<|im_end|>"), (1, 100, "user", None)]
    turns_df = table(spark, "conversations", rows)
    loss = loss_texts(F.col("formatted"), F.col("loss_spans"))
    (unsplit,) = collect_rows(format_conversations(turns_df).withColumn("loss", loss))
    parts_df = format_conversations(turns_df, part_turns=100).withColumn("loss", loss)
    parts = collect_rows(parts_df.orderBy(F.asc_nulls_last("part")))
    assert [part["part"] for part in parts] == [*range(-1, 10), None]
    assert all(part["round_trips"] for part in parts)
    assert "".join(part["formatted"] for part in parts) == unsplit["formatted"]
    assert [text for part in parts for text in part["loss"]] == unsplit["loss"]


def test_parser_rejects_malformed_input(spark):
    texts = [
        "x<|im_start|>a\nb<|im_end|>\n",
        "<|im_start|>a<|im_end|>\n",
        "<|im_start|>a\nb",
    ]
    parsed_df = spark.range(1).select(
        *(ChatTemplate().parse(F.lit(text)) for text in texts)
    )
    assert tuple(parsed_df.first()) == (None, [None], [None])


def test_plan_has_one_shuffle_and_no_python_udfs(spark, sample_dir, capsys):
    summarize_conversations(
        spark.read.parquet(f"{sample_dir}/conversations.parquet")
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


def test_empty_input(spark):
    assert format_conversations(table(spark, "conversations", [])).isEmpty()
