"""Cluster stations by their weekday departure and arrival patterns."""

import logging
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.materialize import checkpoint
from tripmart.schemas import DOUBLE, LONG, columns
from tripmart.session import run_concurrently
from tripmart.storage.contract import Contract
from tripmart.storage.table import Table

logger = logging.getLogger(__name__)

# Inclusive hour range of each day part. All other hours count as night.
DAY_PARTS = {"morning": (6, 9), "midday": (10, 15), "evening": (16, 19)}

_SHARES = {
    f"{part}_{side}": (part, f"{side}_cnt")
    for side in ("departures", "arrivals")
    for part in (*DAY_PARTS, "night")
}

CLUSTER_CENTRES = Contract(
    columns(cluster_id=LONG, stations_cnt=LONG, **dict.fromkeys(_SHARES, DOUBLE)),
    not_null=("cluster_id",),
)


def weekday_usage_profiles(
    hourly_profile: DataFrame, min_events: int = 50
) -> DataFrame:
    """Compute weekday event shares by day part for stations with at least `min_events`."""
    day_part = F.coalesce(
        *(
            F.when(F.col("hour_of_day").between(*hours), name)
            for name, hours in DAY_PARTS.items()
        ),
        F.lit("night"),
    )
    total = F.sum(F.col("departures_cnt") + F.col("arrivals_cnt"))
    shares = (
        (
            F.sum(F.when(F.col("part") == part, F.col(count_column)).otherwise(0))
            / total
        ).alias(name)
        for name, (part, count_column) in _SHARES.items()
    )
    weekdays = hourly_profile.where(~F.col("is_weekend")).withColumn("part", day_part)
    profiles = weekdays.groupBy("station_id").agg(total.alias("events_cnt"), *shares)
    return profiles.where(F.col("events_cnt") >= min_events)


def cluster_stations(
    profiles: DataFrame,
    centres_table: Table,
    num_clusters: int = 4,
    max_iter: int = 1000,
) -> DataFrame:
    """Assign each station a `cluster_id` with k-means and write the centres to `centres_table`.

    Training runs until convergence, or stops with a warning after `max_iter` iterations.
    """
    stations = checkpoint(profiles)
    # MLlib fails if k is 1 or exceeds the number of distinct points.
    k = min(num_clusters, stations.select(*_SHARES).distinct().count())
    if k > 1:
        points = stations.withColumn("features", array_to_vector(F.array(*_SHARES)))
        predictions = _fit_best_k_means(points, k, max_iter).transform(points)
    else:
        predictions = stations.withColumn("prediction", F.lit(0))
    assignments = predictions.withColumn("cluster_id", F.col("prediction").cast("long"))

    # Recompute the centres, since the model's lag one iteration behind its final assignment.
    means = (F.avg(name).alias(name) for name in _SHARES)
    cluster_size = F.count("*").alias("stations_cnt")
    centres_table.overwrite(assignments.groupBy("cluster_id").agg(cluster_size, *means))
    centres = centres_table.read().select(
        "cluster_id", F.struct(*_SHARES).alias("centre")
    )
    distance = F.sqrt(
        sum((F.col(name) - F.col("centre")[name]) ** 2 for name in _SHARES)
    )
    # Safe to broadcast: there are at most `num_clusters` centres.
    return assignments.join(F.broadcast(centres), "cluster_id").select(
        "station_id", "events_cnt", "cluster_id", distance.alias("centre_distance")
    )


def _fit_best_k_means(
    points: DataFrame, num_clusters: int, max_iter: int, num_runs: int = 5
) -> KMeansModel:
    """Return the lowest-cost model across seeds, since one run can reach a poor local optimum."""
    estimators = (
        KMeans(k=num_clusters, seed=seed, maxIter=max_iter) for seed in range(num_runs)
    )
    models = run_concurrently(
        points.sparkSession, *(partial(kmeans.fit, points) for kmeans in estimators)
    )
    if any(model.summary.numIter >= max_iter for model in models):
        logger.warning("The station clusters had not settled after %d steps", max_iter)
    return min(models, key=lambda model: round(model.summary.trainingCost, 9))
