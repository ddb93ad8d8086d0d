"""Synthetic documents and shared helpers for the corpus tests."""

from collections import Counter
from functools import cache
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmart.llm.tables import SCHEMAS

# Intermediate and output column names used by the operators, for testing name collisions.
CONFLICTING_COLUMNS = (
    "document text_hash _doc_id node root first rank count start end length score statistics "
    "fingerprint is_first is_leak cut borders digest payload layout site group copies place ids"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two  WORDS",
    "ÉCOLE école 中文 😀\x0bend\x1f",
    "a\0b",
]


def generate_text(seed, num_words):
    """Generate a line of synthetic words. Different seeds share no long word sequences."""
    rng = Random(seed)
    return " ".join(rng.choices(_vocabulary(), k=num_words))


@cache
def _vocabulary():
    rng = Random(0)
    return [
        "".join(rng.choices("aeioulmnrstkdp", k=rng.randint(2, 11)))
        for _ in range(3000)
    ]


def table(spark, name, rows, partitions=3):
    """Build a corpus table from tuples of its leading columns and add `CONFLICTING_COLUMNS`."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    records = [dict(zip(schema.names, row, strict=False)) for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(
        partitions
    )
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def edge_case_documents():
    """Return rows with unusual and very long texts, null and duplicate IDs, and a duplicate row."""
    rows = [(900 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, generate_text("no id", 60)),
        (None, None),
        (910, generate_text("long", 200_000)),
    ]
    return (
        rows
        + [(911, generate_text("twice", 60))] * 2
        + [(911, generate_text("same id", 60))]
    )


def sample(data_dir, name, *columns):
    rows = pq.read_table(
        f"{data_dir}/{name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def row_multiset(df, *columns):
    return Counter(
        tuple(row.values()) for row in df.select(*columns).toArrow().to_pylist()
    )


def run_sql(query, data_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create(name)
        return connection.sql(query).to_arrow_table().to_pylist()


def min_component_ids(ids, edges):
    """Return the minimum non-null ID in each node's connected component. Edges are index pairs."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [
        min((ids[i] for i in nodes if ids[i] is not None), default=None)
        for nodes in components
    ]
