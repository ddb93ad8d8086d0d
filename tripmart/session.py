"""Helpers for creating a SparkSession and running independent Spark jobs concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Results do not depend on these settings or on the session time zone.
RECOMMENDED_SETTINGS = {
    # The default, INT96, is larger and has no statistics for row group pruning.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A warehouse build compiles several hundred stages; the default cache size is 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column triples the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Observed metrics arrive as listener events, which a full queue would drop on a large cluster.
    "spark.scheduler.listenerbus.eventqueue.capacity": "200000",
    "spark.ui.enabled": "false",
}


def start_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings, which `settings` can extend or override."""
    conf = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order.

    Steps inherit the caller's job group and scheduler pool, so they can be cancelled together.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
