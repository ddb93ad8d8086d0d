"""Five-stage pipeline that transforms raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages
except the last preserve their input columns, including any not in the `documents` schema.
Null text is treated as empty, IDs may be null or duplicated, and empty input yields empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tripmart.llm import decontamination, packing, quality, queries, repeats, simhash
from tripmart.llm.tables import read_table
from tripmart.operators.materialize import spill_to_parquet
from tripmart.session import start_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keep all if none are labeled."""
    labels = queries.read_training_labels(spark, sf_dir)
    return quality.filter_by_quality(docs, labels, queries.QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest ID per group of duplicate, near-duplicate or empty texts."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def remove_repeated_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines and passages, keeping first occurrences; drop documents this empties."""
    return repeats.deduplicate_document_text(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share an n-gram with a benchmark item."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(
        docs, benchmark, queries.CONTAMINATION_NGRAM_SIZE
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document tokens into training sequences and return a manifest with one row per chunk."""
    return queries.build_packing_manifest(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_text),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packing manifest."""
    return _apply_stages(spark, sf_dir, STAGES)


def write_sequences(
    spark: SparkSession, sf_dir: str, output_dir: str, pad_id: int = 0
) -> None:
    """Run the pipeline and write the padded token sequences to a new Parquet directory."""
    pieces = queries.build_packed_pieces(_apply_stages(spark, sf_dir, STAGES[:-1]))
    packing.assemble_sequences(pieces, pad_id, queries.SEQUENCE_TOKENS).write.parquet(
        output_dir
    )


def _apply_stages(spark: SparkSession, sf_dir: str, stages: list) -> DataFrame:
    """Run stages in order, materializing each result as Parquet in shared storage for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in stages:
        docs = spill_to_parquet(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into training sequences."
    )
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the sequences")
    options = parser.parse_args()
    write_sequences(start_session("corpus pipeline"), options.data, options.output)
