"""Corpus queries with production settings. Each takes a SparkSession and a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import (
    chat,
    decontamination,
    nn_descent,
    packing,
    ppm,
    quality,
    repeats,
    simhash,
    style_tree,
    warc,
)
from tripmart.llm.tables import read_table
from tripmart.storage.scratch import new_scratch_path

QUALITY_THRESHOLD = 0.3
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
CONTAMINATION_NGRAM_SIZE = 10
DUPLICATE_COSINE_THRESHOLD = 0.98
TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 2048


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    texts = style_tree.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    return quality.score_quality(
        documents, read_training_labels(spark, data_dir)
    ).select(
        "doc_id",
        _is_in_fold(0, of=5).alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings and flag the representative to keep in each cluster."""
    vectors = read_table(spark, data_dir, "embeddings")
    clusters = nn_descent.cluster_embeddings(
        vectors, nn_descent.NNDescentConfig(threshold=DUPLICATE_COSINE_THRESHOLD)
    )
    is_representative = F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept")
    return clusters.select(
        "vec_id", "n_links", "component_id", is_representative, "audited_recall"
    )


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate lines and passages, keeping their first occurrence in the corpus."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents"))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate cluster."""
    documents = read_table(spark, data_dir, "documents")
    clusters = simhash.cluster_by_simhash(documents, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    hex_fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias(
        "fingerprint"
    )
    return clusters.select("doc_id", hex_fingerprint, "component_id")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with language models trained on the corpus, holding out a seventh."""
    held_out = _is_in_fold(2, of=7)
    scores = ppm.score_documents(read_table(spark, data_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and hash the matched item ids."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return decontamination.find_contamination(*tables, CONTAMINATION_NGRAM_SIZE).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.array_size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in shared scratch storage and list the records read back."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    pages = warc.list_archived_pages(warc.read_archives(spark, archive_dir))
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def summarize_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations and summarize each by parsing its formatted text and loss mask."""
    template = chat.ChatTemplate()
    formatted = F.col("formatted")
    parsed = chat.format_conversations(conversations, template).withColumns(
        {
            "turns": template.parse(formatted),
            "loss": F.array_join(
                chat.loss_texts(formatted, F.col("loss_spans"), template), ""
            ),
        }
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    return parsed.select(
        "conv_id",
        F.array_size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length(formatted).cast("long").alias("formatted_chars"),
        "escaped_turns",
        "round_trips",
    )


def build_packed_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents. `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    return packing.pack_documents(documents, tokenizer_path, END_ID, SEQUENCE_TOKENS)


def build_packing_manifest(documents: DataFrame) -> DataFrame:
    """Return the output of `build_packed_pieces` with token ids replaced by a CRC32 checksum."""
    pieces = build_packed_pieces(documents)
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality model's training labels, excluding the held-out fold."""
    return read_table(spark, data_dir, "labels").where(~_is_in_fold(0, of=5))


def _is_in_fold(fold: int, of: int) -> Column:
    """Check fold membership using a deterministic hash of `doc_id`. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
