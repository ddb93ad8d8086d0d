"""Tests for the generic operators against naive reference implementations on adversarial inputs."""

from collections import Counter
from itertools import accumulate, combinations
from random import Random

from pyspark.sql import functions as F

from tests.support import awkward
from tests.support.by_hand import distance_m
from tests.support.compare import assert_same_rows, collect_rows, collect_sorted_values
from tests.support.samples import make_table_df, make_df
from tripmart.models import stations
from tripmart.models.staging import stg_stations
from tripmart.operators import graph
from tripmart.operators.combine import repeat_rows
from tripmart.operators.communities import find_communities
from tripmart.operators.history import roll_back_history
from tripmart.operators.matching import allocate_greedily
from tripmart.operators.materialize import (
    BROADCAST_LIMIT_SETTING,
    checkpoint,
    materialize_with_stats,
)
from tripmart.operators.periods import collect_distinct_days
from tripmart.operators.running import compute_balance_extremes
from tripmart.operators.spatial import join_within_radius


def test_only_dataframes_within_size_limit_can_be_broadcast(spark):
    spark.conf.set(BROADCAST_LIMIT_SETTING, "10000")
    try:
        small, large = (
            materialize_with_stats(
                spark.range(100).select(F.repeat(F.lit("x"), length).alias("text"))
            )
            for length in (10, 1000)
        )
    finally:
        spark.conf.unset(BROADCAST_LIMIT_SETTING)
    assert (small.count, small.fits_broadcast, large.fits_broadcast) == (
        100,
        True,
        False,
    )


def test_repeat_rows_handles_counts_spanning_multiple_blocks(spark):
    df = make_df(
        spark, "key string, n long", [("none", 0), (None, 1), ("many", 20_001)]
    )
    assert Counter(collect_sorted_values(repeat_rows(df, F.col("n")), "key")) == {
        None: 1,
        "many": 20_001,
    }


def test_running_balance_extremes_are_found_across_time_buckets(spark):
    rng = Random(1)
    events = [
        (key, rng.randrange(60), rng.choice([-1, 1])) for key in list(range(20)) * 80
    ]
    expected = []
    for key in range(20):
        times = sorted({ts for event_key, ts, _ in events if event_key == key})
        changes = (
            sum(event[2] for event in events if event[:2] == (key, ts)) for ts in times
        )
        balances = list(accumulate(changes))
        min_balance = min(balances)
        max_balance = max(balances)
        min_at = times[balances.index(min_balance)]
        max_at = times[balances.index(max_balance)]
        expected.append((key, min_balance, min_at, max_balance, max_at, balances[-1]))
    df = make_df(spark, "key long, at long, change long", events)
    result = compute_balance_extremes(
        df, ["key"], "at", "change", F.floor(F.col("at") / 7)
    )
    assert collect_sorted_values(result, *result.columns) == expected


def test_radius_join_finds_neighbours_near_pole_and_antimeridian(spark):
    rng = Random(2)

    def generate_points():
        near_pole = [
            (90 - rng.random() / 100, rng.uniform(-180, 180)) for _ in range(40)
        ]
        near_antimeridian = [
            (rng.uniform(-0.01, 0.01), rng.choice([-1, 1]) * (180 - rng.random() / 100))
            for _ in range(40)
        ]
        return [
            (point_id, *coords)
            for point_id, coords in enumerate(near_pole + near_antimeridian)
        ]

    points = generate_points()
    places = generate_points()
    pairs = join_within_radius(
        make_df(spark, "point long, lat double, lng double", points),
        make_df(spark, "place long, y double, x double", places),
        ("lat", "lng"),
        ("y", "x"),
        500,
    )
    all_pairs = ((a[0], b[0], distance_m(a[1:], b[1:])) for a in points for b in places)
    expected = [pair for pair in all_pairs if pair[2] <= 500]
    assert (
        expected
        and collect_sorted_values(pairs, "point", "place", "distance_m") == expected
    )


def test_parallel_allocation_matches_sequential_greedy_allocation(spark):
    rng = Random(3)
    sites = [rng.randrange(40) for _ in range(120)]
    balances = [rng.choice([1, 2, 5, 40]) * rng.choice([1, -1]) for _ in sites]
    links = {(a, b): rng.randrange(4) for a in range(40) for b in range(a - 3, a + 4)}
    members = [(0, site, member, balances[member]) for member, site in enumerate(sites)]
    pairs = [
        (src, dst)
        for src in range(120)
        for dst in range(120)
        if balances[src] > 0 > balances[dst]
    ]
    candidates = [
        (links[sites[src], sites[dst]], src, dst)
        for src, dst in pairs
        if (sites[src], sites[dst]) in links
    ]
    expected = []
    for distance, src, dst in sorted(candidates):
        if amount := min(balances[src], -balances[dst]):
            balances[src] -= amount
            balances[dst] += amount
            expected.append((distance, src, dst, amount))
    members_df = make_df(
        spark, "group long, site long, member long, balance long", members
    )
    links_df = make_df(
        spark,
        "a long, b long, distance long",
        [(*link, dist) for link, dist in links.items()],
    )
    result = allocate_greedily(
        members_df.withColumn("site", F.array("site")),
        links_df.selectExpr("array(a) AS site", "array(b) AS to_site", "distance"),
        lambda iteration: F.floor((F.col("site")[0] + 8 * iteration) / 16),
    )
    assert (
        collect_sorted_values(result, "distance", "giver", "taker", "amount")
        == expected
    )


def test_find_tree_roots_handles_long_chains(spark):
    chains = spark.range(600).selectExpr(
        "id AS node", "if(id % 300 = 0, id, id - 1) AS parent"
    )
    assert collect_sorted_values(
        graph.find_tree_roots(chains).rows, "node", "root"
    ) == [(node, node - node % 300) for node in range(600)]


def test_shortest_paths_rank_by_length_then_hops_then_target_id(spark):
    edges = ["ab1", "bc1", "ca1", "cY1", "aX9", "dX4", "dY4", "eY5", "ed1", "Xf1"]
    weighted_edges = [(source, target, int(weight)) for source, target, weight in edges]
    result = graph.find_nearest_targets(
        make_df(spark, "source string, target string, weight long", weighted_edges),
        make_df(spark, "node string", ["X", "Y"]),
    )
    paths = [
        "".join(map(str, row))
        for row in collect_sorted_values(result, "node", "goal", "length", "hops")
    ]
    assert paths == ["XX00", "YY00", "aY33", "bY22", "cY11", "dX41", "eY51"]


def test_planted_communities_are_recovered_despite_a_hub(spark):
    rng = Random(4)
    edges = [
        (a, b, rng.randint(3, 9) if a // 12 == b // 12 else 1)
        for a, b in combinations(range(60), 2)
        if rng.random() < (0.7 if a // 12 == b // 12 else 0.1)
    ]
    edges += [(node, 99, 8) for node in range(60)] + [(100, 100, 5)]
    result = find_communities(
        make_df(spark, "source long, target long, weight long", edges)
    )
    community_by_node = dict(collect_sorted_values(result, "node", "community"))
    assert len({(node // 12, community_by_node[node]) for node in range(60)}) == 5
    assert len({community_by_node[node] for node in (*range(60), 100)}) == 6


def test_incremental_and_replayed_history_match_full_build(spark):
    rng = Random(5)
    rows = [
        row
        for day in awkward.SNAPSHOT_DAYS
        for row in awkward.generate_listings(rng, day)
    ]
    staged = stg_stations(make_table_df(spark, "raw_stations", rows))
    snapshot_date = F.col("_snapshot_date")
    days = collect_distinct_days(staged, "_snapshot_date")
    full_build = stations.snp_stations(staged)

    incremental = full_build.limit(0)
    for run_date in (*days, days[-1]):
        current = stations.stations_current(staged.where(snapshot_date <= run_date))
        incremental = checkpoint(stations.merge_current_stations(incremental, current))
    replayed = stations.snp_stations(
        staged.where(snapshot_date >= days[2]), roll_back_history(full_build, days[2])
    )
    assert_same_rows(collect_rows(incremental), collect_rows(full_build))
    assert_same_rows(collect_rows(replayed), collect_rows(full_build))
