"""Near-duplicate detection for embeddings using NN-descent.

Each distinct vector is a node with a list of its nearest known neighbours. The lists are seeded by
random projections, then refined by comparing neighbours of neighbours until no new link is found.
A list that contains only links doubles in size. Recall is audited against a brute-force search of
a sample, and the graph is refined further if it is too low. See Dong et al., "Efficient K-Nearest
Neighbor Graph Construction for Generic Similarity Measures".
"""

import math
import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.components import (
    connected_components,
    union_components,
    with_clusters,
)
from tripmart.llm.crowds import count_links, cross_cluster_links
from tripmart.llm.vectors import (
    cosine,
    encode_half_precision,
    decode_half_precision,
    is_valid_vector,
    find_similar_pairs,
    to_unit_matrix,
)
from tripmart.llm.words import to_list_array
from tripmart.operators.joins import join_lookup
from tripmart.operators.materialize import (
    Measured,
    prevent_filter_pushdown,
    materialize_with_stats,
    spill_to_parquet,
)

# Rounding to half precision rotates a unit vector by at most 2^-11 radians, so the error in the
# angle between two vectors stays below this tolerance.
_ANGLE_TOLERANCE = 1e-3


@dataclass(frozen=True)
class NNDescentConfig:
    """NN-descent parameters. Only `threshold` defines a link; the rest tune the search."""

    # Minimum cosine similarity for two vectors to be linked.
    threshold: float = 0.98
    # Initial and maximum neighbour list size. A component with a saturated list is compared exactly
    # with itself and with all nearby vectors, so neither value caps the links per vector.
    neighbours: int = 8
    most_neighbours: int = 64
    # Maximum angle between neighbours, as a multiple of the threshold angle. More distant vectors
    # do not lead to links.
    reach: float = 3.0
    # Vectors a task compares at once when seeding lists, and when counting a component's links.
    block_rows: int = 512
    tile_rows: int = 4096
    # Sample size for the brute-force recall audit. While recall is below the target, the search
    # continues with twice as many projections, for at most `attempts` attempts.
    audit_rows: int = 2000
    target_recall: float = 0.99
    attempts: int = 4

    @property
    def horizon(self) -> float:
        """Minimum cosine similarity for two vectors to be neighbours."""
        return math.cos(min(self.reach * math.acos(self.threshold), math.pi))

    @property
    def doubtful(self) -> tuple[float, float]:
        """Bounds of the borderline cosine range, where half precision cannot determine a link."""
        angle = math.acos(self.threshold)
        max_angle = angle + _ANGLE_TOLERANCE
        min_angle = angle - _ANGLE_TOLERANCE
        return math.cos(max_angle) if max_angle < math.pi else -2, (
            math.cos(min_angle) if min_angle > 0 else 2
        )


def cluster_embeddings(
    embeddings: DataFrame, search: NNDescentConfig = NNDescentConfig()
) -> DataFrame:
    """Return each `vec_id` with its `n_links` and `component_id`, the smallest id in its component.

    Vectors are linked only if they have the same `label` and dimension and their cosine similarity
    meets the threshold. A vector that is null or zero, has a null or non-finite element, or has no
    label gets no links. Each row counts as a separate vector, so duplicate rows link to each other.
    Null ids sort last. `audited_recall` is the mean fraction of links found for the audited
    vectors; a warning is issued if it stays below the target.
    """
    digests = {
        f"digest_{seed}": F.xxhash64(F.lit(seed), "label", "embedding")
        for seed in (1, 2)
    }
    hashed = embeddings.select("vec_id", "label", "embedding").withColumns(digests)
    valid = hashed.where(F.isnotnull("label") & is_valid_vector(F.col("embedding")))
    deduplicated = valid.groupBy(*digests).agg(
        F.first(F.xxhash64("label", F.array_size("embedding"))).alias("group"),
        F.first("embedding").alias("embedding"),
        F.count("*").alias("copies"),
    )
    nodes = materialize_with_stats(
        deduplicated.withColumn("node", F.monotonically_increasing_id()),
        spill_to_parquet,
    )
    components, link_counts, recall = _run_neighbour_search(nodes, search)

    node_lookup = nodes.rows.join(link_counts, "node", "left").select(
        *digests, "node", (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links")
    )
    assignments = spill_to_parquet(
        hashed.select("vec_id", *digests)
        .join(node_lookup, list(digests), "left")
        .drop(*digests)
    )
    clustered = with_clusters(
        assignments.where(F.isnotnull("node")), components, "vec_id"
    )
    matched = clustered.select(
        "vec_id", "n_links", F.col("first.vec_id").alias("component_id")
    )
    unmatched = assignments.where(F.isnull("node")).select("vec_id", F.lit(0), "vec_id")
    return matched.union(unmatched).withColumn("audited_recall", F.lit(recall))


def _run_neighbour_search(
    nodes: Measured, search: NNDescentConfig
) -> tuple[Measured, DataFrame, float]:
    """Return the connected components, the `links` count per linked `node`, and the recall."""
    expected_counts = _count_links_brute_force(nodes.rows, search)
    graph = None
    projections = range(_projections_needed(nodes.count, search))
    for _ in range(search.attempts):
        seed_graph = materialize_with_stats(
            _build_seed_graph(nodes.rows, projections, search),
            spill_to_parquet,
            doubts=F.count_if("is_doubtful"),
        )
        edges = seed_graph.rows
        if graph is not None:
            edges = edges.unionByName(graph.withColumn("is_doubtful", F.lit(False)))
        seeded_nodes = _filter_seeded_nodes(nodes.rows, edges)
        if seed_graph.metrics["doubts"]:
            edges = _rescore_borderline_edges(seeded_nodes, edges, search)
        graph = _run_nn_descent(seeded_nodes, edges.drop("is_doubtful"), search)
        components, link_counts = _build_threshold_links(
            nodes.rows, seeded_nodes, graph, search
        )
        node_recall = F.least(F.lit(1), F.zeroifnull("links") / F.col("expected"))
        audited = expected_counts.join(link_counts, "node", "left")
        recall = audited.agg(F.coalesce(F.avg(node_recall), F.lit(1.0))).first()[0]
        if recall >= search.target_recall:
            break
        projections = range(projections.stop, 2 * projections.stop)
    else:
        warnings.warn(
            f"NN-descent found only {recall:.1%} of the audited links", stacklevel=3
        )
    return components, link_counts, recall


def _projections_needed(num_nodes: int, search: NNDescentConfig) -> int:
    """Estimate the projections needed to reach the target recall for pairs at the threshold."""
    num_planes = math.log2(max(num_nodes / search.block_rows, 1)) + 2
    split_probability = 1 - (1 - math.acos(search.threshold) / math.pi) ** num_planes
    max_miss_rate = max(1 - search.target_recall, 1e-4)
    return (
        max(math.ceil(math.log(max_miss_rate, split_probability)), 1)
        if 0 < split_probability < 1
        else 1
    )


def _build_seed_graph(
    nodes: DataFrame, projections: range, search: NNDescentConfig
) -> DataFrame:
    """Build seed edges by comparing blocks of vectors sorted by random-hyperplane LSH code.

    Range partitioning stays balanced even when labels or codes are skewed. Vectors are shuffled
    once per projection, so they are encoded in half precision to reduce shuffle size. An edge that
    rounding could move across the threshold is flagged `is_doubtful`.
    """

    @F.arrow_udf("codes array<long>, rounded binary")
    def compute_sketch(vectors: pa.Array) -> pa.Array:
        dims = vectors.value_lengths().to_numpy()
        codes = np.zeros((len(vectors), len(projections)), np.int64)
        for dim in np.unique(dims):
            matrix = to_unit_matrix(vectors.filter(dims == dim))
            for column, seed in enumerate(projections):
                sign_bits = (
                    matrix @ np.random.default_rng(seed).standard_normal((dim, 64)) > 0
                )
                codes[dims == dim, column] = np.packbits(sign_bits).view(">i8")
        code_lists = to_list_array(
            pa.array(codes.ravel()), np.full(len(vectors), len(projections))
        )
        return pa.StructArray.from_arrays(
            [code_lists, encode_half_precision(vectors)], ["codes", "rounded"]
        )

    sort_keys = ("projection", "group", "code", "digest_1")
    sketched = nodes.withColumn("sketch", compute_sketch("embedding"))
    exploded = sketched.select(
        "*", F.posexplode("sketch.codes").alias("projection", "code")
    )
    partitioned = exploded.select(
        *sort_keys, "node", "sketch.rounded"
    ).repartitionByRange(*sort_keys)
    flag_schema = "is_bridge boolean, is_crowded boolean, is_doubtful boolean"
    return partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        partial(_search_seed_blocks, search=search),
        f"node long, other long, cosine double, {flag_schema}",
    )


def _search_seed_blocks(
    batches: Iterator[pa.RecordBatch], search: NNDescentConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        key_changes = np.diff(
            [batch["projection"].to_numpy(), batch["group"].to_numpy()]
        ).any(axis=0)
        for start, end in pairwise([0, *np.flatnonzero(key_changes) + 1, len(batch)]):
            num_blocks = math.ceil((end - start) / search.block_rows)
            for block_start, block_end in pairwise(
                np.linspace(start, end, num_blocks + 1).astype(int)
            ):
                yield _search_seed_block(
                    batch.slice(block_start, block_end - block_start), search
                )


def _search_seed_block(
    block: pa.RecordBatch, search: NNDescentConfig
) -> pa.RecordBatch:
    """Return each vector's nearest neighbours in a block and a bridge edge to its component root.

    Bridges keep two dense clusters connected even when each fills its members' neighbour lists. A
    vector with enough links to fill the largest list is saturated (`is_crowded`) and emits only
    bridges. A borderline cosine is emitted as null and does not merge components yet: each vector
    emits its best borderline edge to another component as a bridge flagged `is_doubtful`.
    """
    vectors = decode_half_precision(block["rounded"])
    indices = np.arange(len(block))
    cosines = vectors @ vectors.T
    np.fill_diagonal(cosines, -np.inf)
    lower_bound, upper_bound = search.doubtful
    is_link = cosines >= upper_bound
    max_cosines = cosines.max(axis=1)
    roots = union_components(indices.copy(), *np.nonzero(is_link))
    is_saturated = is_link.sum(axis=1) >= search.most_neighbours

    def build_edges(
        left: np.ndarray, right: np.ndarray, is_bridge: bool
    ) -> pa.RecordBatch:
        ids = block["node"].to_numpy()
        edge_cosines = cosines[left, right]
        is_borderline = (edge_cosines >= lower_bound) & (edge_cosines < upper_bound)
        columns = {
            "node": ids[left],
            "other": ids[right],
            "cosine": pa.array(edge_cosines, mask=is_borderline),
            "is_bridge": np.full(len(left), is_bridge),
            "is_crowded": is_bridge & (is_saturated[left] | is_saturated[right]),
            "is_doubtful": roots[left] != roots[right] if is_bridge else is_borderline,
        }
        keep_mask = is_bridge | (edge_cosines >= min(search.horizon, lower_bound))
        return pa.record_batch(columns).filter(keep_mask & (left != right))

    sources = np.flatnonzero(
        (max_cosines >= min(search.horizon, lower_bound)) & ~is_saturated
    )
    nearest = np.argsort(-cosines[sources], axis=1)[:, : search.neighbours]
    candidates = np.flatnonzero(max_cosines >= lower_bound)
    cross_cosines = np.where(
        roots[candidates, None] == roots, -np.inf, cosines[candidates]
    )
    has_bridge = cross_cosines.max(axis=1) >= lower_bound
    return pa.concat_batches(
        [
            build_edges(
                np.repeat(sources, nearest.shape[1]), nearest.ravel(), is_bridge=False
            ),
            build_edges(indices, roots, is_bridge=True),
            build_edges(
                candidates[has_bridge],
                cross_cosines[has_bridge].argmax(axis=1),
                is_bridge=True,
            ),
        ]
    )


def _filter_seeded_nodes(nodes: DataFrame, seed_edges: DataFrame) -> DataFrame:
    """Keep nodes that have a seed edge. The rest are unreachable and need not be shuffled."""
    endpoints = seed_edges.select(
        F.explode(F.array("node", "other")).alias("node")
    ).distinct()
    return spill_to_parquet(
        nodes.join(endpoints, "node", "left_semi").select("node", "embedding", "copies")
    )


def _rescore_borderline_edges(
    nodes: DataFrame, seed_edges: DataFrame, search: NNDescentConfig
) -> DataFrame:
    """Compute exact cosines for borderline edges and drop bridges that fall below the threshold."""
    borderline = seed_edges.where("is_doubtful").drop("cosine")
    candidates = borderline.groupBy("node").agg(F.collect_set("other").alias("others"))
    rescored = spill_to_parquet(
        borderline.join(_score_candidates(nodes, candidates), ["node", "other"])
    )
    valid_edges = rescored.where(
        ~F.col("is_bridge") | (F.col("cosine") >= search.threshold)
    )
    return seed_edges.where(~F.col("is_doubtful")).unionByName(valid_edges)


def _run_nn_descent(
    nodes: DataFrame, seed_edges: DataFrame, search: NNDescentConfig
) -> DataFrame:
    """Refine neighbour lists until an iteration adds no link. Bridges pass through unchanged."""

    def update_graph(
        candidates: DataFrame, existing: DataFrame | None = None
    ) -> Measured:
        in_range = prevent_filter_pushdown(candidates, "cosine").where(
            F.col("cosine") >= search.horizon
        )
        edges = _symmetrize_edges(
            in_range.select("node", "other", "cosine", F.lit(True).alias("is_new"))
        )
        neighbours = _build_neighbour_lists(
            edges if existing is None else edges.unionByName(existing), search
        )
        is_new_link = F.col("is_new") & (F.col("cosine") >= search.threshold)
        return materialize_with_stats(
            neighbours, spill_to_parquet, new_links=F.count_if(is_new_link)
        )

    graph = update_graph(seed_edges.where(~F.col("is_crowded")))
    is_improving = graph.count > 0
    while is_improving:
        candidates = _score_candidates(
            nodes, _neighbours_of_neighbours(graph.rows, search)
        )
        graph = update_graph(
            candidates, graph.rows.drop("is_crowded").withColumn("is_new", F.lit(False))
        )
        is_improving = graph.metrics["new_links"] > 0
    neighbours = graph.rows.drop("is_new").withColumn("is_bridge", F.lit(False))
    return neighbours.unionByName(seed_edges.where("is_bridge"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions = F.expr(
        "array(struct(node, other), struct(other AS node, node AS other))"
    )
    return edges.select(F.inline(both_directions), "cosine", "is_new")


def _top_k_neighbours(edges: DataFrame, k: int) -> DataFrame:
    """Return each node's `k` nearest distinct neighbours with their `rank`.

    Tasks prune the edges of high-degree nodes before the window shuffle.
    """
    deduplicated = edges.groupBy("node", "other").agg(
        F.max("cosine").alias("cosine"), F.min("is_new").alias("is_new")
    )
    window = Window.partitionBy("node").orderBy(F.desc("cosine"), "other")
    return deduplicated.withColumn("rank", F.row_number().over(window)).where(
        F.col("rank") <= k
    )


def _build_neighbour_lists(edges: DataFrame, search: NNDescentConfig) -> DataFrame:
    """Build neighbour lists, doubling each until it exceeds its link count or reaches the limit."""
    link_count = F.count_if(F.col("cosine") >= search.threshold).over(
        Window.partitionBy("node")
    )
    doublings = (
        F.floor(F.log2(F.greatest(link_count / search.neighbours, F.lit(0.5)))) + 1
    )
    ranked = _top_k_neighbours(edges, search.most_neighbours).withColumns(
        {
            "size": search.neighbours * F.pow(2, doublings),
            "is_crowded": link_count >= search.most_neighbours,
        }
    )
    return ranked.where("rank <= size").drop("rank", "size")


def _neighbours_of_neighbours(graph: DataFrame, search: NNDescentConfig) -> DataFrame:
    """Return each `node` with its two-hop candidates as `others`, excluding current neighbours.

    At least one hop must use a new edge. The second hop may follow an edge in either direction.
    """
    neighbours = _top_k_neighbours(_symmetrize_edges(graph), search.most_neighbours)
    adjacency = neighbours.groupBy(F.col("node").alias("via")).agg(
        F.collect_list("other").alias("all"),
        F.collect_list(F.when(F.col("is_new"), F.col("other"))).alias("new"),
    )
    paths = graph.where(~F.col("is_crowded")).join(
        adjacency, F.col("other") == F.col("via")
    )
    two_hop_ids = F.flatten(
        F.collect_list(F.when(F.col("is_new"), F.col("all")).otherwise(F.col("new")))
    )
    excluded_ids = F.array_append(F.collect_list("other"), F.col("node"))
    return paths.groupBy("node").agg(
        F.array_except(two_hop_ids, excluded_ids).alias("others")
    )


def _score_candidates(nodes: DataFrame, candidates: DataFrame) -> DataFrame:
    pairs = candidates.join(nodes, "node").select(
        "node", F.col("embedding").alias("own"), F.explode("others").alias("other")
    )
    vector_pairs = pairs.join(
        nodes.select(F.col("node").alias("other"), "embedding"), "other"
    )
    return vector_pairs.select(
        "node", "other", cosine("own", "embedding").alias("cosine")
    )


def _build_threshold_links(
    nodes: DataFrame, seeded_nodes: DataFrame, graph: DataFrame, search: NNDescentConfig
) -> tuple[Measured, DataFrame]:
    """Return connected components and per-node link counts from edges that meet the threshold.

    Links are computed exactly for components that contain a saturated node.
    """
    is_link = (F.col("cosine") >= search.threshold) & ~F.col("is_bridge")
    edges = graph.where(is_link | F.col("is_bridge")).select("node", "other")
    components = connected_components(materialize_with_stats(edges, spill_to_parquet))

    saturated = _find_saturated_components(graph, components)
    weights = seeded_nodes.select(F.col("node").alias("other"), "copies")
    weighted_links = graph.where(is_link).join(weights, "other")
    link_counts = weighted_links.groupBy("node").agg(F.sum("copies").alias("links"))
    if saturated.count:
        root_mapping = {"root": "root"}
        clustered = join_lookup(
            nodes, components, {"node": "node"}, root_mapping
        ).select("node", F.coalesce("root", "node").alias("root"), "group", "embedding")
        cross_links = materialize_with_stats(
            cross_cluster_links(
                clustered, saturated, search.threshold, search.tile_rows
            ),
            spill_to_parquet,
        )
        if cross_links.count:
            edges = cross_links.rows.union(components.rows.select("node", "root"))
            components = connected_components(
                materialize_with_stats(edges, spill_to_parquet)
            )
            saturated = _find_saturated_components(graph, components)
        members = join_lookup(
            components.rows, saturated, root_mapping, {}, "left_semi"
        ).join(nodes, "node")
        members = spill_to_parquet(
            members.select("node", "root", "embedding", "copies")
        )
        exact_counts = count_links(members, search.threshold, search.tile_rows)
        link_counts = (
            link_counts.union(exact_counts)
            .groupBy("node")
            .agg(F.max("links").alias("links"))
        )
    return components, spill_to_parquet(link_counts)


def _find_saturated_components(graph: DataFrame, components: Measured) -> Measured:
    """Return the `root` of each component that contains a saturated (`is_crowded`) node."""
    saturated_nodes = graph.where("is_crowded").select("node")
    with_roots = join_lookup(
        saturated_nodes, components, {"node": "node"}, {"root": "root"}
    )
    return materialize_with_stats(
        with_roots.select("root").distinct(), spill_to_parquet
    )


def _count_links_brute_force(nodes: DataFrame, search: NNDescentConfig) -> DataFrame:
    """Return the exact link count, as `expected`, for each sampled `node` that has links."""
    sample = nodes.orderBy("digest_2").limit(search.audit_rows).toArrow()
    broadcast_sample = nodes.sparkSession.sparkContext.broadcast(sample)

    def count_in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = broadcast_sample.value
        ids = queries["node"].to_numpy()
        groups = queries["group"].to_numpy()
        link_counts = np.zeros(len(queries), np.int64)
        for batch in batches:
            for group in np.intersect1d(groups, batch["group"]):
                query_indices = np.flatnonzero(groups == group)
                rows = batch.filter(batch["group"].to_numpy() == group)
                left = to_unit_matrix(queries["embedding"].take(query_indices))
                right = to_unit_matrix(rows["embedding"])
                for query, row in find_similar_pairs(left, right, search.threshold):
                    is_other_node = (
                        ids[query_indices[query]] != rows["node"].to_numpy()[row]
                    )
                    np.add.at(
                        link_counts,
                        query_indices[query],
                        rows["copies"].to_numpy()[row] * is_other_node,
                    )
        yield pa.record_batch(
            {"node": ids[link_counts > 0], "links": link_counts[link_counts > 0]}
        )

    partial_counts = nodes.mapInArrow(count_in_batches, "node long, links long")
    return spill_to_parquet(
        partial_counts.groupBy("node").agg(F.sum("links").alias("expected"))
    )
