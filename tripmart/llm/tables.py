"""Corpus table schemas and helpers for joining per-document decisions back to their rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.materialize import Measured
from tripmart.sources.exports import get_export_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}

# Ids can be null or duplicated, so documents use a composite key of id and text hash.
DOCUMENT_KEY = ("doc_id", "text_hash")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table that has at least the columns listed in `SCHEMAS`."""
    return spark.read.parquet(get_export_path(folder, name))


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def document_key() -> list[Column]:
    """Return the column expressions that compute a document's `DOCUMENT_KEY`."""
    return [F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash")]


def join_documents(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join on `DOCUMENT_KEY` using null-safe equality."""
    right = right.withColumnsRenamed({name: f"_{name}" for name in DOCUMENT_KEY})
    join_conditions = [
        F.col(name).eqNullSafe(F.col(f"_{name}")) for name in DOCUMENT_KEY
    ]
    return left.join(right, join_conditions, "left").drop(
        *(f"_{name}" for name in DOCUMENT_KEY)
    )


def with_decisions(documents: DataFrame, decisions: Measured) -> DataFrame:
    """Wrap each row in a `document` struct and join its decision, with nulls if there is none.

    Only documents that change have a decision. If the decisions are small enough to broadcast, no
    text is shuffled. Otherwise, adaptive query execution handles skew from heavily duplicated rows.
    """
    keyed = documents.select(F.struct("*").alias("document"), *document_key())
    return join_documents(keyed, decisions.hinted)
