"""Test approximate, ML and heuristic queries against error bounds, holdout accuracy or invariants."""

import bisect
import math
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import accumulate, pairwise, product

import numpy as np
import pytest

from tests.support.by_hand import distance_m, active_station_positions
from tests.support.compare import collect_rows, sql_rows, collect_sorted_values
from tests.support.samples import exported_rows
from tests.support.yardsticks import louvain_modularity, spanning_tree_metres
from tripmart.analytics import estimates
from tripmart.analytics import queries as analytics
from tripmart.learning import queries as learning
from tripmart.models.trips import ROUTE_KEY


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def is_realistic(folder, sample_dir):
    """Return whether the dataset has learnable patterns, which accuracy assertions require."""
    return folder == sample_dir


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def latest_batch_month(rows):
    return max((row["_batch_month"] for row in rows), default=None)


def mean_squared_error(errors):
    return statistics.fmean(error**2 for error in errors)


def test_duration_quantiles_are_within_rank_error_bound(spark, folder):
    valid_trips = [
        row
        for row in sql_rows("fct_trips", folder)
        if row["duration_minutes"] is not None and 0 <= row["duration_minutes"] <= 1440
    ]
    groups = group_rows(
        valid_trips, lambda t: (t["started_date_local"].replace(day=1), t["rider_type"])
    )
    result = collect_rows(analytics.approx_duration_quantiles(spark, folder))
    assert len(result) == len(groups)
    for row in result:
        group = groups[row["month_start_date"], row["rider_type"]]
        minutes = sorted(trip["duration_minutes"] for trip in group)
        assert row["trips_cnt"] == len(minutes)
        assert row["p50_minutes"] <= row["p90_minutes"] <= row["p99_minutes"]
        for percentile in (50, 90, 99):
            value = row[f"p{percentile}_minutes"]
            tolerance = 0.002 * len(minutes) + 1
            min_rank = minutes.index(value) + 1
            max_rank = bisect.bisect_right(minutes, value)
            assert (
                min_rank - tolerance
                <= percentile / 100 * len(minutes)
                <= max_rank + tolerance
            )


def test_station_reach_approximates_exact_distinct_count(spark, folder):
    routes_by_origin = group_rows(
        sql_rows("route_counts", folder), lambda row: row["origin"]
    )
    result = collect_rows(analytics.approx_station_reach(spark, folder))
    assert len(result) == len(routes_by_origin)
    for row in result:
        station_routes = routes_by_origin[row["start_station_id"]]
        assert row["trips_cnt"] == sum(route["trips"] for route in station_routes)
        assert row["destinations_est"] == pytest.approx(len(station_routes), rel=0.03)


def test_heavy_routes_include_all_frequent_and_no_rare_routes(spark, folder):
    routes = sql_rows("route_counts", folder)
    trip_counts = {(row["origin"], row["destination"]): row["trips"] for row in routes}
    total = sum(trip_counts.values())
    result = collect_rows(analytics.approx_heavy_routes(spark, folder))
    heavy_hitters = {
        (row["start_station_id"], row["end_station_id"]): row for row in result
    }
    assert len(heavy_hitters) == len(result)
    assert {
        route for route in trip_counts if trip_counts[route] * 1000 >= total
    } <= heavy_hitters.keys()
    for route, row in heavy_hitters.items():
        assert trip_counts[route] * 2000 >= total == row["total_trips_cnt"]
        assert abs(row["trips_est"] - trip_counts[route]) * 2000 <= total


def test_sketch_error_bounds_hold_when_cardinality_exceeds_capacity(spark):
    rare_df = spark.range(400_000).selectExpr("string(id % 10)", "string(id)")
    # Route n has 2n + 1 trips, from 1 to 1,599. The heavy-hitter threshold (0.1%) is 1,040 trips.
    common_df = spark.range(640_000).selectExpr(
        "'hub'", "string(floor(sqrt(id * 7919 % 640000)))"
    )
    trips_df = rare_df.union(common_df).toDF(*ROUTE_KEY).repartition(4)
    for row in collect_rows(estimates.station_reach(trips_df)):
        destinations = 800 if row["start_station_id"] == "hub" else 40_000
        assert row["destinations_est"] == pytest.approx(destinations, rel=0.03)
    heavy_hitters = collect_sorted_values(
        estimates.heavy_routes(trips_df), *ROUTE_KEY, "trips_est"
    )
    assert (
        set(range(520, 800))
        <= {int(end) for _, end, _ in heavy_hitters}
        <= set(range(260, 800))
    )
    assert all(
        start == "hub" and abs(count - 2 * int(end)) < 520
        for start, end, count in heavy_hitters
    )


def test_distinct_counts_merge_across_batches(spark, folder):
    batches = group_rows(
        exported_rows(folder, "raw_trips"), lambda row: row["_batch_month"]
    )
    estimates = collect_rows(analytics.approx_distinct_by_batch(spark, folder))
    result = {row["_batch_month"]: row for row in estimates}
    assert result.keys() == batches.keys()
    for metric, key_columns in {"rides": ["ride_id"], "routes": ROUTE_KEY}.items():
        cumulative_keys = set()
        for month, rows in sorted(batches.items()):
            batch_keys = {
                key
                for row in rows
                if None not in (key := tuple(map(row.get, key_columns)))
            }
            cumulative_keys |= batch_keys
            assert result[month]["rows_cnt"] == len(rows)
            assert result[month][f"{metric}_est"] == pytest.approx(
                len(batch_keys), rel=0.02
            )
            assert result[month][f"{metric}_to_date_est"] == pytest.approx(
                len(cumulative_keys), rel=0.02
            )


def test_duration_predictions_beat_median_baseline(spark, folder, is_realistic):
    trips = sql_rows("fct_trips", folder)
    latest_month = latest_batch_month(trips)
    valid_trips = [
        row
        for row in trips
        if 0 < (row["duration_minutes"] or 0) <= 1440
        and row["distance_km"] is not None
        and row["distance_km"] <= 50
    ]
    holdout = {
        t["ride_id"]: t["duration_minutes"]
        for t in valid_trips
        if t["_batch_month"] == latest_month
    }
    result = collect_rows(learning.predict_trip_duration(spark, folder))
    returned_durations = [(row["ride_id"], row["duration_minutes"]) for row in result]
    assert sorted(returned_durations) == sorted(holdout.items())
    assert all(0 < row["predicted_minutes"] < math.inf for row in result)
    if is_realistic:
        training = (row for row in valid_trips if row["_batch_month"] < latest_month)
        median = statistics.median(row["duration_minutes"] for row in training)
        error = sum(
            abs(row["predicted_minutes"] - row["duration_minutes"]) for row in result
        )
        assert error <= 0.6 * sum(abs(median - minutes) for minutes in holdout.values())


def test_rider_type_predictions_meet_auc_threshold(spark, folder, is_realistic):
    trips = sql_rows("fct_trips", folder)
    latest_month = latest_batch_month(trips)
    expected_rides = Counter(
        (row["ride_id"], row["rider_type"])
        for row in trips
        if row["_batch_month"] == latest_month
        or row["rider_type"] not in ("member", "casual")
    )
    result = collect_rows(learning.predict_rider_type(spark, folder))
    assert (
        Counter((row["ride_id"], row["rider_type"]) for row in result) == expected_rides
    )
    assert all(0 <= row["casual_probability"] <= 1 for row in result)
    if is_realistic:
        casual_scores, member_scores = (
            np.array(
                [
                    row["casual_probability"]
                    for row in result
                    if row["rider_type"] == rider_type
                ]
            )
            for rider_type in ("casual", "member")
        )
        roc_auc = (np.sign(casual_scores[:, None] - member_scores).mean() + 1) / 2
        assert roc_auc >= 0.75


def test_station_forecast_beats_global_mean_baseline(spark, folder, is_realistic):
    month = latest_batch_month(exported_rows(folder, "raw_trips"))
    fact_rows = sql_rows("fct_station_daily", folder)
    daily_flows = {(row["station_id"], row["date_day"]): row for row in fact_rows}
    history = [
        row for row in daily_flows.values() if 1 <= (month - row["date_day"]).days <= 56
    ]
    stations = {row["station_id"] for row in history}
    result = collect_rows(learning.forecast_station_flows(spark, folder))
    assert sorted((row["station_id"], row["date_day"]) for row in result) == sorted(
        (station, day) for station in stations for day in days_in_month(month)
    )
    for direction in ("departures", "arrivals"):
        actual_col, predicted_col = f"{direction}_cnt", f"predicted_{direction}"
        for row in result:
            assert row[actual_col] == daily_flows.get(
                (row["station_id"], row["date_day"]), {}
            ).get(actual_col, 0)
            assert 0 <= row[predicted_col] < math.inf
        if is_realistic:
            baseline = sum(row[actual_col] for row in history) / (56 * len(stations))
            model_mse = mean_squared_error(
                row[actual_col] - row[predicted_col] for row in result
            )
            assert model_mse <= 0.7 * mean_squared_error(
                row[actual_col] - baseline for row in result
            )


def test_hourly_forecast_beats_rider_type_mean_baseline(spark, folder, is_realistic):
    month = latest_batch_month(exported_rows(folder, "raw_trips"))
    trip_counts, history_totals = Counter(), Counter()
    for row in sql_rows("rpt_trips_hourly", folder):
        trip_counts[row["date_day"], row["hour_of_day"], row["rider_type"]] += row[
            "trips_cnt"
        ]
        history_totals[row["rider_type"]] += row["trips_cnt"] * (
            1 <= (month - row["date_day"]).days <= 28
        )
    expected_keys = product(days_in_month(month), range(24), ("casual", "member"))
    result = collect_rows(learning.forecast_hourly_demand(spark, folder))
    actual_counts = sorted(tuple(row.values())[:4] for row in result)
    assert actual_counts == [(*key, trip_counts[key]) for key in expected_keys]
    assert all(0 <= row["predicted_trips"] < math.inf for row in result)
    if is_realistic:
        model_mse = mean_squared_error(
            row["trips_cnt"] - row["predicted_trips"] for row in result
        )
        baseline = {
            rider_type: count / (28 * 24)
            for rider_type, count in history_totals.items()
        }
        baseline_mse = mean_squared_error(
            row["trips_cnt"] - baseline[row["rider_type"]] for row in result
        )
        assert model_mse <= 0.7 * baseline_mse


def days_in_month(month):
    days = (month + timedelta(days=offset) for offset in range(31 if month else 0))
    return [day for day in days if day.month == month.month]


def test_station_clusters_explain_most_variance(spark, folder, is_realistic):
    counts_by_station = defaultdict(lambda: np.zeros((4, 2)))
    for row in sql_rows("station_hourly_flow_profile", folder):
        if not row["is_weekend"]:
            time_bucket = bisect.bisect([6, 10, 16, 20], row["hour_of_day"]) % 4
            counts_by_station[row["station_id"]][time_bucket] += (
                row["departures_cnt"],
                row["arrivals_cnt"],
            )
    profiles = {
        station: counts / counts.sum()
        for station, counts in counts_by_station.items()
        if counts.sum() >= 50
    }
    result = collect_rows(learning.station_usage_clusters(spark, folder))
    assert sorted(row["station_id"] for row in result) == sorted(profiles)
    for cluster, members in group_rows(result, lambda row: row["cluster_id"]).items():
        assert cluster in range(4)
        centroid = np.mean([profiles[row["station_id"]] for row in members], axis=0)
        for row in members:
            assert row["events_cnt"] == counts_by_station[row["station_id"]].sum()
            distance = np.linalg.norm(profiles[row["station_id"]] - centroid)
            assert row["centre_distance"] == pytest.approx(distance)
    if is_realistic:
        points = np.array([profiles[station].ravel() for station in sorted(profiles)])
        best_cost = min(k_means_cost(points, seed) for seed in range(100))
        cost = sum(row["centre_distance"] ** 2 for row in result)
        assert cost <= min(
            1.05 * best_cost, 0.5 * points.var(axis=0).sum() * len(points)
        )


def k_means_cost(points, seed):
    centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
    for _ in range(30):
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        labels = squared_distances.argmin(axis=1)
        centroids = np.array(
            [points[labels == cluster].mean(axis=0) for cluster in set(labels)]
        )
    return squared_distances.min(axis=1).sum()


def test_communities_cover_all_stations_and_approach_louvain_modularity(
    spark, folder, is_realistic
):
    members = collect_rows(analytics.station_communities(spark, folder))
    result = {row["station_id"]: row for row in members}
    community_ids = {row["station_id"]: row["community_id"] for row in members}
    degrees, internal_degrees = Counter(), Counter()
    routes = [tuple(row.values()) for row in sql_rows("route_counts", folder)]
    for origin, destination, trips in routes:
        for station in (origin, destination):
            degrees[station] += trips
            internal_degrees[station] += trips * (
                community_ids[origin] == community_ids[destination]
            )
    assert {station: row["trip_ends_cnt"] for station, row in result.items()} == degrees

    modularity = 0
    for community_id, members in group_rows(result, community_ids.get).items():
        assert community_id == min(members)
        for station in members:
            assert result[station]["community_stations_cnt"] == len(members)
            internal_share = internal_degrees[station] / degrees[station]
            assert result[station]["internal_share"] == pytest.approx(internal_share)
        modularity += sum(map(internal_degrees.get, members)) / degrees.total()
        modularity -= (sum(map(degrees.get, members)) / degrees.total()) ** 2
    assert modularity >= (0.95 * louvain_modularity(routes) if is_realistic else 0)


def test_truck_tours_are_feasible_and_reconcile_with_net_flows(
    spark, folder, is_realistic
):
    positions = active_station_positions(folder)
    net_flows = {
        (row["date_day"], row["station_id"]): row["net_flow"]
        for row in sql_rows("fct_station_daily", folder)
        if row["net_flow"] and row["station_id"] in positions
    }
    result = collect_rows(analytics.rebalancing_truck_tours(spark, folder))

    def get_load_delta(stop):
        return stop["bikes_picked_up"] - stop["bikes_dropped_off"]

    stops_by_station_day = group_rows(
        result, lambda stop: (stop["date_day"], stop["station_id"])
    )
    assert stops_by_station_day.keys() == net_flows.keys()
    for key, stops in stops_by_station_day.items():
        stop_flows = [get_load_delta(stop) + stop["unserved_bikes"] for stop in stops]
        assert sum(stop_flows) == net_flows[key] and all(
            flow * net_flows[key] > 0 for flow in stop_flows
        )

    tours = group_rows(result, lambda stop: stop["tour_id"])
    unserved = tours.pop(None, [])
    for stops in tours.values():
        stops.sort(key=lambda stop: stop["stop_number"])
        loads = list(accumulate(map(get_load_delta, stops)))
        assert [stop["stop_number"] for stop in stops] == list(range(1, len(stops) + 1))
        assert [stop["truck_load"] for stop in stops] == loads
        assert loads[-1] == min(loads) == 0 and max(loads) <= 25
        for previous_stop, stop in pairwise(stops):
            leg = distance_m(
                positions[previous_stop["station_id"]], positions[stop["station_id"]]
            )
            assert stop["leg_m"] == pytest.approx(leg, abs=1)
    if is_realistic:
        legs = [stop["leg_m"] for stops in tours.values() for stop in stops[1:]]
        pairwise_distances = [
            distance_m(a, b) for a in positions.values() for b in positions.values()
        ]
        assert statistics.fmean(legs) < 0.6 * statistics.fmean(pairwise_distances)
        mst_lengths = [
            spanning_tree_metres([positions[stop["station_id"]] for stop in stops])
            for stops in tours.values()
        ]
        assert sum(legs) < 1.6 * sum(mst_lengths)
        for stops, mst_length in zip(tours.values(), mst_lengths, strict=True):
            assert sum(stop["leg_m"] for stop in stops[1:]) <= 4 * mst_length + len(
                stops
            )
        for daily_unserved in group_rows(
            unserved, lambda stop: stop["date_day"]
        ).values():
            assert len({stop["unserved_bikes"] > 0 for stop in daily_unserved}) == 1
