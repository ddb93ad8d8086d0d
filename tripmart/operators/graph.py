"""Graph algorithms built on iterative joins. Edges have `source`, `target` and `weight` columns.

Each iteration is checkpointed to truncate lineage, so a lost executor costs at most one iteration.
Convergence metrics are collected while the checkpoint is written and need no separate job.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.joins import join_lookup
from tripmart.operators.materialize import (
    Measured,
    checkpoint,
    materialize_with_stats,
    spill_to_parquet,
)


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge together with its reverse."""
    reverse_edge = F.struct(
        F.col("target").alias("source"), F.col("source").alias("target")
    )
    return edges.select(
        F.inline(F.array(F.struct("source", "target"), reverse_edge)), "weight"
    )


def compute_pagerank(
    edges: DataFrame, num_iterations: int, damping: float
) -> DataFrame:
    """Run weighted PageRank and return each `node` with its rank (`share`) and `out_weight`.

    Ranks are initialized uniformly. In each iteration, a node sends the `damping` fraction of its
    rank along its outgoing edges, and all remaining rank is redistributed uniformly.
    """
    edges = checkpoint(edges)
    endpoints = F.array(
        F.struct(F.col("source").alias("node"), "weight"),
        F.struct(F.col("target").alias("node"), F.lit(0).cast("long").alias("weight")),
    )
    by_node = edges.select(F.inline(endpoints)).groupBy("node")
    nodes = materialize_with_stats(by_node.agg(F.sum("weight").alias("out_weight")))
    weighted_edges = join_lookup(
        edges, nodes, {"source": "node"}, {"out_weight": "out_weight"}
    )
    fraction = (damping * F.col("weight") / F.col("out_weight")).alias("fraction")
    transitions = checkpoint(weighted_edges.select("source", "target", fraction))

    # A node's rank is its incoming contributions (`received`) plus a scalar teleportation term.
    contributions = nodes.select("node", F.lit(0.0).alias("received"))
    rank = F.lit(1 / max(nodes.count, 1))
    for _ in range(num_iterations if nodes.count else 0):
        flows = join_lookup(
            transitions, contributions, {"source": "node"}, {"received": "received"}
        )
        inflows = flows.groupBy(F.col("target").alias("node")).agg(
            F.sum(rank * F.col("fraction")).alias("received")
        )
        contributions = materialize_with_stats(inflows, sent=F.sum("received"))
        rank = (
            F.zeroifnull("received") + (1 - contributions.metrics["sent"]) / nodes.count
        )
    result = nodes.rows.join(contributions.rows, "node", "left")
    return result.select("node", rank.alias("share"), "out_weight")


def find_tree_roots(parents: DataFrame) -> Measured:
    """Find the `root` of each `node` in a forest, given its `parent`. A root is its own parent.

    Pointer jumping doubles the distance covered per iteration, so a million-node chain takes about 20.
    """
    state = materialize_with_stats(
        parents.select("node", F.col("parent").alias("root")), spill_to_parquet
    )
    while True:
        ancestors = join_lookup(state.rows, state, {"root": "node"}, {"root": "beyond"})
        has_changed = (F.col("beyond") != F.col("root")).alias("moved")
        next_state = ancestors.select(
            "node", F.col("beyond").alias("root"), has_changed
        )
        state = materialize_with_stats(
            next_state, spill_to_parquet, moved=F.count_if("moved")
        )
        if not state.metrics["moved"]:
            return state.select("node", "root")


def find_nearest_targets(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the nearest target (`goal`), path `length` and `hops` for each `node` that can reach one.

    Weights are positive edge lengths. Ties are broken by fewest hops, then by smallest target. This
    multi-source shortest path search runs backwards from all targets, and each iteration extends
    only the paths that improved in the previous one.
    """
    edges = checkpoint(edges)
    zero = F.lit(0).cast("long")
    is_new = F.lit(True).alias("is_new")
    initial_paths = targets.select(
        "node",
        zero.alias("length"),
        zero.alias("hops"),
        F.col("node").alias("goal"),
        is_new,
    )
    best_paths = materialize_with_stats(initial_paths, improved=F.count("*"))
    path_cols = ("length", "hops", "goal")
    while best_paths.metrics["improved"]:
        frontier = best_paths.where(F.col("is_new"))
        frontier_edges = join_lookup(
            edges,
            frontier,
            {"target": "node"},
            {name: name for name in path_cols},
            "inner",
        )
        candidate_paths = frontier_edges.select(
            F.col("source").alias("node"),
            (F.col("length") + F.col("weight")).alias("length"),
            (F.col("hops") + 1).alias("hops"),
            "goal",
            is_new,
        )
        updated_paths = (
            candidate_paths.unionByName(
                best_paths.rows.withColumn("is_new", F.lit(False))
            )
            .groupBy("node")
            .agg(F.min(F.struct(*path_cols, "is_new")).alias("path"))
        )
        best_paths = materialize_with_stats(
            updated_paths.select("node", "path.*"), improved=F.count_if("is_new")
        )
    return best_paths.rows.drop("is_new")
