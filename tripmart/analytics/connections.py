"""Graph analytics with stations as nodes and trip routes as edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.models.trips import (
    ROUTE_KEY,
    filter_docked_trips,
    duration_seconds,
    filter_one_way_trips,
    filter_valid_duration_trips,
)
from tripmart.operators import graph
from tripmart.operators.communities import find_communities
from tripmart.operators.joins import join_lookup
from tripmart.operators.materialize import checkpoint, materialize_with_stats
from tripmart.operators.running import exact_percentiles


def bike_drift(
    trips: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Estimate each station's fleet share without rebalancing, by PageRank from a uniform start."""
    shares = graph.compute_pagerank(
        _route_edges(filter_docked_trips(trips)), iterations, damping
    )
    return shares.toDF("station_id", "bike_share", "departures_cnt")


def service_zones(trips: DataFrame) -> DataFrame:
    """Group stations into zones by linking each to the partner with the most two-way traffic."""
    node, neighbor = F.col("source"), F.col("target")
    edges = graph.symmetrize_edges(_route_edges(trips)).where(node.isNotNull())
    edge_weights = edges.groupBy(node, neighbor).agg(F.sum("weight").alias("weight"))
    top_neighbor = F.min(
        F.when(neighbor != node, F.struct((-F.col("weight")).alias("rank"), neighbor))
    )
    by_node = edge_weights.groupBy(node.alias("node"))
    partners = materialize_with_stats(
        by_node.agg(top_neighbor["target"].alias("partner"))
    )

    # Edge weights never decrease along a chain of partners and ties go to the smaller id, so every
    # chain ends in a two-node cycle. Making one of the two nodes the root yields a forest.
    partner_links = join_lookup(
        partners.rows, partners, {"partner": "node"}, {"partner": "chosen_back"}
    )
    is_cycle_root = (F.col("chosen_back") == F.col("node")) & (
        F.col("node") < F.col("partner")
    )
    parent = F.when(is_cycle_root, F.col("node")).otherwise(
        F.coalesce("partner", "node")
    )
    roots = graph.find_tree_roots(partner_links.select("node", parent.alias("parent")))
    zones = _label_groups(roots.rows, "root")
    return partners.rows.join(zones, "node").toDF(
        "station_id", "partner_station_id", "zone_id", "zone_stations_cnt"
    )


def station_communities(trips: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Detect communities of stations that mostly exchange bikes among themselves.

    A community is identified by its smallest station id. `trip_ends_cnt` counts a station's
    departures and arrivals on dock-to-dock trips, and `internal_share` is the fraction of those
    trips that stay within its community.
    """
    routes = checkpoint(_route_edges(filter_docked_trips(trips)))
    memberships = materialize_with_stats(find_communities(routes, resolution))
    edges = graph.symmetrize_edges(routes)
    for join_key, output_column in (("source", "community"), ("target", "reached")):
        edges = join_lookup(
            edges, memberships, {join_key: "node"}, {"community": output_column}
        )
    internal_weight = F.when(
        F.col("community") == F.col("reached"), F.col("weight")
    ).otherwise(0)
    node_stats = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight"), F.sum(internal_weight) / F.sum("weight")
    )
    result = _label_groups(memberships.rows, "community").join(node_stats, "node")
    return result.toDF(
        "station_id",
        "community_id",
        "community_stations_cnt",
        "trip_ends_cnt",
        "internal_share",
    )


def ride_time_to_charging(
    trips: DataFrame, stations: DataFrame, min_trips: int = 3
) -> DataFrame:
    """Find the shortest path by ride time from each station to a charger, with no hop limit.

    Edges are routes with at least `min_trips` trips, weighted by median trip duration.
    """
    durations = filter_valid_duration_trips(filter_one_way_trips(trips)).select(
        *ROUTE_KEY, duration_seconds().alias("seconds")
    )
    medians = exact_percentiles(durations, ROUTE_KEY, "seconds", {"weight": 50})
    edges = medians.where(F.col("rows_cnt") >= min_trips).select(*ROUTE_KEY, "weight")
    nodes = checkpoint(
        stations.select(F.col("station_id").alias("node"), "is_charging")
    )
    chargers = nodes.where("is_charging")
    paths = graph.find_nearest_targets(
        edges.toDF("source", "target", "weight"), chargers
    )
    return (
        nodes.join(paths, "node", "left")
        .select("node", "goal", "length", "hops")
        .toDF("station_id", "charger_station_id", "ride_seconds", "links_cnt")
    )


def _route_edges(trips: DataFrame) -> DataFrame:
    return trips.groupBy(*ROUTE_KEY).count().toDF("source", "target", "weight")


def _label_groups(memberships: DataFrame, group_key: str) -> DataFrame:
    """Label each `node` with the smallest node id in its group and the group's size."""
    group_stats = memberships.groupBy(group_key).agg(
        F.min("node").alias("name"), F.count("*").alias("size")
    )
    labeled = join_lookup(
        memberships,
        materialize_with_stats(group_stats),
        {group_key: group_key},
        {"name": "name", "size": "size"},
    )
    return labeled.select("node", "name", "size")
