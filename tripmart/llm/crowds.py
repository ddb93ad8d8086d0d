"""Exact similarity links for vector clusters that are too dense for neighbour lists.

Core vectors, those within half the threshold angle of their cluster's centroid, are all linked to
each other and only need to be counted. Non-core (rim) vectors are compared with the whole cluster
in bounded-size tiles distributed across tasks. Tasks emit only counts, never pairs.

A vector outside a cluster can link to it only if its angle to the centroid is at most the cluster
radius plus the threshold angle. These candidates are also compared with the whole cluster in tiles,
and each task emits the clusters it finds to be linked.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.vectors import (
    cosine,
    l2_normalise,
    find_similar_pairs,
    to_unit_matrix,
)
from tripmart.operators.joins import HotKeyConfig, join_lookup
from tripmart.operators.materialize import (
    Measured,
    materialize_with_stats,
    spill_to_parquet,
)

# Safety margin applied to bounds to allow for floating-point rounding error.
_MARGIN = 1e-9


def count_links(members_df: DataFrame, threshold: float, tile_rows: int) -> DataFrame:
    """Return each `node` with `links`, the total `copies` of the other nodes linked to it.

    `members_df` has a `node`, its cluster's `root`, an `embedding` and its number of `copies`.
    """
    join_keys = {"root": "root"}
    hot_keys = HotKeyConfig(members_df.select("root"), ["node"])
    centroids = materialize_with_stats(_centroids(members_df), spill_to_parquet)
    with_centroid_df = join_lookup(
        members_df, centroids, join_keys, {"centre": "centre"}, hot=hot_keys
    )
    is_core = (
        cosine("embedding", "centre") >= math.cos(math.acos(threshold) / 2) + _MARGIN
    )
    classified_df = spill_to_parquet(
        with_centroid_df.withColumn("is_core", is_core).drop("centre")
    )
    tile_counts_df = classified_df.groupBy("root").agg(
        F.ceil(F.count_if(~F.col("is_core")) / tile_rows).alias("rim_tiles"),
        F.ceil(F.count_if("is_core") / tile_rows).alias("core_tiles"),
        F.sum(F.when(F.col("is_core"), F.col("copies"))).alias("core_copies"),
    )
    lookup_cols = {name: name for name in tile_counts_df.columns[1:]}
    classified_df = join_lookup(
        classified_df,
        materialize_with_stats(tile_counts_df, spill_to_parquet),
        join_keys,
        lookup_cols,
        hot=hot_keys,
    )

    tile = F.expr(
        "if(is_core, rim_tiles + pmod(hash(node), core_tiles), pmod(hash(node), rim_tiles))"
    )
    partner_tiles = F.expr("sequence(0, rim_tiles + if(is_core, 0, core_tiles) - 1)")
    replicated_df = classified_df.where("rim_tiles > 0").select(
        *members_df.columns,
        tile.alias("tile"),
        F.explode(partner_tiles).alias("partner"),
    )
    tile_pairs_df = replicated_df.withColumns(
        {"low": F.least("tile", "partner"), "high": F.greatest("tile", "partner")}
    )
    rim_links_df = tile_pairs_df.groupBy("root", "low", "high").applyInArrow(
        lambda tiles: _compare_tiles(tiles, threshold), "node long, links long"
    )
    core_links_df = classified_df.where("is_core").selectExpr(
        "node", "core_copies - copies AS links"
    )
    return (
        rim_links_df.union(core_links_df)
        .groupBy("node")
        .agg(F.sum("links").alias("links"))
    )


def cross_cluster_links(
    vectors: DataFrame, dense_clusters: Measured, threshold: float, tile_rows: int
) -> DataFrame:
    """Return edges from each dense cluster's root (`node`) to each linked cluster's root (`other`).

    `vectors` has a `node`, its cluster's `root`, an `embedding` and a `group`; vectors can link only
    within their group. `dense_clusters` lists the `root` of each dense cluster.
    """
    join_keys = {"root": "root"}
    hot_keys = HotKeyConfig(vectors.select("root"), ["node"])
    flagged_df = join_lookup(
        vectors, dense_clusters, join_keys, {"root": "crowd"}, hot=hot_keys
    )
    flagged_df = spill_to_parquet(
        flagged_df.withColumn("is_crowded", F.isnotnull("crowd"))
    )
    members_df = flagged_df.where("is_crowded")
    candidates_df = _compare_tile_pairs(
        _cluster_bounds(members_df, threshold),
        flagged_df.drop("crowd"),
        "group",
        tile_rows,
        _find_candidate_clusters,
        f"node long, root long, embedding {dict(vectors.dtypes)['embedding']}, crowd long",
    )
    return _compare_tile_pairs(
        members_df.select(*candidates_df.columns),
        spill_to_parquet(candidates_df),
        "crowd",
        tile_rows,
        lambda members, candidates: _linked_clusters(members, candidates, threshold),
        "node long, other long",
    )


def _cluster_bounds(members_df: DataFrame, threshold: float) -> DataFrame:
    """Return each cluster's centroid and the minimum cosine to it (`least`) needed for a link."""
    centroids = materialize_with_stats(_centroids(members_df), spill_to_parquet)
    hot_keys = HotKeyConfig(members_df.select("root"), ["node"])
    with_centroid_df = join_lookup(
        members_df, centroids, {"root": "root"}, {"centre": "centre"}, hot=hot_keys
    )
    radius = F.acos(F.greatest(F.min("cosine") - _MARGIN, F.lit(-1.0)))
    min_cosine = F.cos(F.least(radius + math.acos(threshold), F.lit(math.pi))) - _MARGIN
    return spill_to_parquet(
        with_centroid_df.withColumn("cosine", cosine("embedding", "centre"))
        .groupBy("group", F.col("root").alias("node"))
        .agg(F.first("centre").alias("centre"), min_cosine.alias("least"))
    )


def _compare_tile_pairs(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    tile_rows: int,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `compare` to every pair of left and right tiles that share the same `key`."""
    combined_df = left_df.withColumn("is_left", F.lit(True)).unionByName(
        right_df.withColumn("is_left", F.lit(False)), allowMissingColumns=True
    )
    tile_counts_df = combined_df.groupBy(key).agg(
        F.ceil(F.count_if("is_left") / tile_rows).alias("left_tiles"),
        F.ceil(F.count_if(~F.col("is_left")) / tile_rows).alias("right_tiles"),
    )
    matched_keys = materialize_with_stats(
        tile_counts_df.where("left_tiles > 0 AND right_tiles > 0"), spill_to_parquet
    )
    lookup_cols = {name: name for name in tile_counts_df.columns[1:]}
    hot_keys = HotKeyConfig(combined_df.select(key), ["node"])
    replicated_df = join_lookup(
        combined_df, matched_keys, {key: key}, lookup_cols, "inner", hot=hot_keys
    ).selectExpr(
        *combined_df.columns,
        "pmod(hash(node), if(is_left, left_tiles, right_tiles)) AS tile",
        "explode(sequence(0, if(is_left, right_tiles, left_tiles) - 1)) AS partner",
    )
    tile_pairs_df = replicated_df.selectExpr(
        *combined_df.columns,
        "if(is_left, tile, partner) AS left_tile",
        "if(is_left, partner, tile) AS right_tile",
    )

    def compare_sides(tiles: pa.Table) -> pa.Table:
        return compare(
            tiles.filter(tiles["is_left"]), tiles.filter(pc.invert(tiles["is_left"]))
        )

    return tile_pairs_df.groupBy(key, "left_tile", "right_tile").applyInArrow(
        compare_sides, schema
    )


def _find_candidate_clusters(reaches: pa.Table, vectors: pa.Table) -> pa.Table:
    """Pair each vector with the dense clusters (`crowd`) that it may link to.

    Each pair of dense clusters is checked in one direction only.
    """
    unit_vectors = to_unit_matrix(vectors["embedding"])
    centroids = to_unit_matrix(reaches["centre"])
    rows, columns = np.hstack(
        list(find_similar_pairs(unit_vectors, centroids, reaches["least"].to_numpy()))
    )
    cluster_ids = reaches["node"].to_numpy()[columns]
    is_candidate = ~vectors["is_crowded"].to_numpy()[rows] | (
        vectors["root"].to_numpy()[rows] > cluster_ids
    )
    candidates = vectors.select(["node", "root", "embedding"]).take(rows[is_candidate])
    return candidates.append_column("crowd", pa.array(cluster_ids[is_candidate]))


def _linked_clusters(
    members: pa.Table, candidates: pa.Table, threshold: float
) -> pa.Table:
    is_linked = np.zeros(len(candidates), bool)
    candidate_vectors = to_unit_matrix(candidates["embedding"])
    member_vectors = to_unit_matrix(members["embedding"])
    for rows, _ in find_similar_pairs(candidate_vectors, member_vectors, threshold):
        is_linked[rows] = True
    linked_roots = np.unique(candidates["root"].to_numpy()[is_linked])
    return pa.table(
        {
            "node": np.full(len(linked_roots), members["crowd"][0].as_py()),
            "other": linked_roots,
        }
    )


def _centroids(members_df: DataFrame) -> DataFrame:
    """Return a centroid direction per `root`: the sum of its unit vectors, unless they cancel out."""
    coordinates_df = members_df.select(
        "root", F.posexplode(l2_normalise(F.col("embedding"))).alias("axis", "part")
    )
    sums_df = coordinates_df.groupBy("root", "axis").agg(
        (F.sum("part") + _MARGIN).alias("total")
    )
    sorted_sums = F.sort_array(F.collect_list(F.struct("axis", "total")))
    return sums_df.groupBy("root").agg(sorted_sums["total"].alias("centre"))


def _compare_tiles(tiles: pa.Table, threshold: float) -> pa.Table:
    vectors = to_unit_matrix(tiles["embedding"])
    copies = tiles["copies"].to_numpy()
    low_indices, high_indices = (
        np.flatnonzero(pc.equal(tiles["tile"], tiles[side])) for side in ("low", "high")
    )
    link_counts = np.zeros(len(tiles), np.int64)
    for rows, columns in find_similar_pairs(
        vectors[low_indices], vectors[high_indices], threshold
    ):
        left = low_indices[rows]
        right = high_indices[columns]
        if tiles["low"][0] == tiles["high"][0]:
            left, right = left[left < right], right[left < right]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
    return pa.table({"node": tiles["node"], "links": link_counts})
