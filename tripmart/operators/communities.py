"""Community detection by modularity optimization, based on Louvain (Blondel et al., 2008).

Each node moves to the neighbouring community with the largest modularity gain. On convergence,
each community is collapsed into a node and the process repeats. A final refinement phase moves
individual nodes of the original graph.

This implementation moves all nodes in parallel using joins and aggregations. Modularity subtracts
the edge weight expected from node degrees alone, so a highly connected hub does not merge the
whole graph into one community, as it would with label propagation.
"""

import logging
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.graph import symmetrize_edges
from tripmart.operators.joins import HotKeyConfig, join_lookup
from tripmart.operators.materialize import (
    Measured,
    materialize_with_stats,
    spill_to_parquet,
)

logger = logging.getLogger(__name__)


def find_communities(
    edges: DataFrame, resolution: float = 1.0, min_gain: float = 1e-4
) -> DataFrame:
    """Assign a `community` label to each `node` of a weighted graph.

    Edges are treated as undirected. A `resolution` above 1 favours smaller communities. Each level
    stops once two consecutive sweeps each improve modularity (at most 1) by no more than
    `min_gain`, and logs its final modularity.
    """
    original_graph = graph = _aggregate_edges(symmetrize_edges(edges))
    membership = None
    while True:
        degrees = (
            graph.rows.groupBy("source").agg(F.sum("weight")).toDF("node", "degree")
        )
        singleton_labels = degrees.withColumn("community", F.col("node"))
        labels, has_improved = _move_nodes(
            graph, singleton_labels, resolution, min_gain
        )
        membership = (
            labels.rows
            if membership is None
            else _relabel(membership, labels, "community")
        )
        if not has_improved:
            refined_labels, _ = _move_nodes(
                original_graph, membership, resolution, min_gain
            )
            return refined_labels.rows.select("node", "community")
        graph = _aggregate_edges(
            _relabel(_relabel(graph.rows, labels, "source"), labels, "target")
        )


def _aggregate_edges(edges: DataFrame) -> Measured:
    aggregated = edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
    return materialize_with_stats(aggregated, spill_to_parquet, total=F.sum("weight"))


def _relabel(df: DataFrame, labels: Measured, column: str) -> DataFrame:
    joined = join_lookup(df, labels, {column: "node"}, {"community": "_label"})
    return joined.withColumn(column, F.col("_label")).drop("_label")


def _move_nodes(
    graph: Measured, initial_df: DataFrame, resolution: float, min_gain: float
) -> tuple[Measured, bool]:
    """Run the local moving phase and return the best labels and whether modularity improved."""
    initial_labels = best_labels = labels = materialize_with_stats(
        initial_df, spill_to_parquet
    )
    best_modularity, stalled_sweeps = float("-inf"), 0
    for sweep_index in count():
        next_labels = _run_sweep(graph, labels, resolution, sweep_index)
        modularity = next_labels.metrics["modularity_before"] or 0
        gain = modularity - best_modularity
        if gain > 0:
            best_labels, best_modularity = labels, modularity
        # Require two stalled sweeps, since a given move is allowed in only one sweep of each pair.
        stalled_sweeps = stalled_sweeps + 1 if gain <= min_gain else 0
        if stalled_sweeps == 2:
            logger.info(
                "Stopped at modularity %.4f after a last gain of %.1e", modularity, gain
            )
            return best_labels, best_labels is not initial_labels
        labels = next_labels


def _run_sweep(
    graph: Measured, labels: Measured, resolution: float, sweep_index: int
) -> Measured:
    """Assign each node its best allowed community and compute the input labels' modularity."""
    total_weight = graph.metrics["total"] or 1
    is_own_community = F.col("option") == F.col("own")
    scaled_degree = F.col("degree") * (resolution / total_weight)
    volume_without_node = F.col("volume") - F.when(
        is_own_community, F.col("degree")
    ).otherwise(0)
    score = F.col("linked") - scaled_degree * volume_without_node
    modularity_term = F.col("linked") + F.col("loops") - scaled_degree * F.col("volume")
    # Two nodes moving to each other's community would just swap labels. To prevent this, order
    # communities by a seeded hash and alternate the allowed move direction between sweeps.
    seed = F.lit(str(sweep_index // 2))
    is_ascending = F.xxhash64("option", seed) > F.xxhash64("own", seed)
    candidates = _find_candidate_communities(graph, labels).where(
        is_own_community | (is_ascending == bool(sweep_index % 2))
    )
    best_candidate = F.max(
        F.struct(score.alias("appeal"), is_own_community.alias("stays"), "option")
    )
    next_labels = candidates.groupBy(F.col("source").alias("node"), "degree").agg(
        best_candidate["option"].alias("community"),
        # Decimal sums are order-independent, so every run stops at the same sweep.
        F.sum(F.when(is_own_community, modularity_term / total_weight))
        .cast("decimal(28, 18)")
        .alias("contribution"),
    )
    return materialize_with_stats(
        next_labels,
        spill_to_parquet,
        modularity_before=F.sum("contribution").cast("double"),
    )


def _find_candidate_communities(graph: Measured, labels: Measured) -> DataFrame:
    """Return one row per node and candidate community (`option`): its `own` or a neighbouring one.

    `linked` is the edge weight from the node to the candidate, and `volume` is the candidate's
    total degree. High-volume communities are candidates for many nodes, so they are treated as hot
    join keys and split by volume.
    """
    labelled_edges = join_lookup(
        graph.rows, labels, {"target": "node"}, {"community": "option"}
    )
    own_communities = labels.rows.select("node", "community").toDF("source", "option")
    is_self_loop = F.col("source") == F.col("target")
    candidate_weights = (
        labelled_edges.unionByName(own_communities, allowMissingColumns=True)
        .groupBy("source", "option")
        .agg(
            F.sum(F.when(~is_self_loop, F.col("weight")).otherwise(0)).alias("linked"),
            F.sum(F.when(is_self_loop, F.col("weight")).otherwise(0)).alias("loops"),
        )
    )
    by_community = labels.rows.groupBy(F.col("community").alias("option"))
    volumes = materialize_with_stats(
        by_community.agg(F.sum("degree").alias("volume")), spill_to_parquet
    )
    hot_key_config = HotKeyConfig(volumes.rows, ["source"], times="volume")
    candidates = join_lookup(
        candidate_weights,
        labels,
        {"source": "node"},
        {"community": "own", "degree": "degree"},
    )
    return join_lookup(
        candidates,
        volumes,
        {"option": "option"},
        {"volume": "volume"},
        hot=hot_key_config,
    )
