"""Duplicate clustering: connected components over the edges found by an operator."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.graph import find_tree_roots
from tripmart.operators.joins import HotKeyConfig, join_lookup
from tripmart.operators.materialize import (
    Measured,
    materialize_with_stats,
    spill_to_parquet,
)

# Number of Arrow batches of edges that a task contracts at a time.
_BATCHES_PER_CHUNK = 128


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union edges into `roots`, which maps each index to the smallest index in its component."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def connected_components(edges: Measured) -> Measured:
    """Map each `node` in the edge list to its `root`, the smallest node in its component.

    Edges have two long columns, `node` and `other`. In each iteration, every task contracts its
    local edges, each node hooks onto the smallest root that any task assigned to it, and edges
    between different trees carry over. The number of endpoints at least halves every two iterations.
    """
    components = roots = _hook(edges)
    while (edges := _cross_tree_edges(edges, roots)).count:
        roots = _hook(edges)
        merged_df = join_lookup(
            components.rows, roots, {"root": "node"}, {"root": "merged"}
        )
        components = materialize_with_stats(
            merged_df.select("node", F.coalesce("merged", "root").alias("root")),
            spill_to_parquet,
        )
    return components


def with_clusters(df: DataFrame, components: Measured, *order_cols: str) -> DataFrame:
    """Add each row's cluster size (`class_size`) and cluster representative (`first`).

    Rows belong to the same cluster if they share a `node` or their nodes share a root. `first` is
    the cluster's smallest struct of `order_cols`: an id and any tie-breakers. Null ids sort last.
    """
    labeled_df = join_lookup(df, components, {"node": "node"}, {"root": "root"})
    labeled_df = labeled_df.withColumn("root", F.coalesce("root", "node"))
    clusters_df = labeled_df.groupBy("root").agg(
        F.min(F.struct(F.isnull(order_cols[0]).alias("is_last"), *order_cols)).alias(
            "first"
        ),
        F.count("*").alias("size"),
    )
    duplicate_clusters = materialize_with_stats(
        clusters_df.where(F.col("size") > 1).select("root", "size", "first.*"),
        spill_to_parquet,
    )
    lookup_cols = {name: f"_{name}" for name in ("size", *order_cols)}
    representative = F.struct(
        *(F.col(lookup_cols[name]).alias(name) for name in order_cols)
    )
    return join_lookup(
        labeled_df, duplicate_clusters, {"root": "root"}, lookup_cols
    ).select(
        *df.columns,
        F.coalesce("_size", F.lit(1)).alias("class_size"),
        F.when(F.isnull("_size"), F.struct(*order_cols))
        .otherwise(representative)
        .alias("first"),
    )


def _hook(edges: Measured) -> Measured:
    local_roots_df = edges.rows.mapInArrow(_contract, "node long, parent long")
    return find_tree_roots(
        local_roots_df.groupBy("node").agg(F.min("parent").alias("parent"))
    )


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        edges = pa.Table.from_batches(chunk)
        nodes, endpoints = np.unique(
            np.append(edges["node"], edges["other"]), return_inverse=True
        )
        roots = union_components(np.arange(len(nodes)), *np.split(endpoints, 2))
        yield pa.record_batch({"node": nodes, "parent": nodes[roots]})


def _cross_tree_edges(edges: Measured, roots: Measured) -> Measured:
    edges_df = edges.rows
    hot_keys = HotKeyConfig(
        edges_df.select(F.explode(F.array("node", "other"))), ["node", "other"]
    )
    for endpoint in ("node", "other"):
        edges_df = join_lookup(
            edges_df,
            roots,
            {endpoint: "node"},
            {"root": f"{endpoint}_root"},
            hot=hot_keys,
        )
    root_edges_df = edges_df.select(
        F.col("node_root").alias("node"), F.col("other_root").alias("other")
    )
    return materialize_with_stats(
        root_edges_df.where(F.col("node") != F.col("other")), spill_to_parquet
    )
