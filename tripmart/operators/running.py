"""Running totals and order statistics for groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sum(value_col: str, keys: Sequence[str], order: Sequence[str]) -> Column:
    """Return the cumulative sum of `value_col` within each group, including the current row."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value_col).over(window)


def compute_balance_extremes(
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    delta_col: str,
    time_bucket: Column,
) -> DataFrame:
    """Compute the minimum, maximum and final running balance of each group, starting from 0.

    Events with the same timestamp are applied together. Each group's row holds the `lowest` and
    `highest` balance after an event, when they first occurred (`lowest_at`, `highest_at`), and the
    `final` balance.

    `time_bucket` must increase with time. Each bucket is aggregated separately and only the
    aggregates are combined, so no task processes a whole group.
    """
    deltas_df = events_df.groupBy(*keys, time_col).agg(
        F.sum(delta_col).alias(delta_col)
    )
    running_df = deltas_df.withColumn("_slice", time_bucket).withColumn(
        "_level", running_sum(delta_col, [*keys, "_slice"], [time_col])
    )
    bucket_stats_df = running_df.groupBy(*keys, "_slice").agg(
        F.sum(delta_col).alias(delta_col),
        _earliest_minimum(F.col("_level"), time_col).alias("low"),
        _earliest_minimum(-F.col("_level"), time_col).alias("high"),
    )
    offsets_df = bucket_stats_df.withColumn(
        "_start", running_sum(delta_col, keys, ["_slice"]) - F.col(delta_col)
    )
    group_stats_df = offsets_df.groupBy(*keys).agg(
        F.sum(delta_col).alias("final"),
        _earliest_minimum(F.col("low.value") + F.col("_start"), "low.at").alias("low"),
        _earliest_minimum(F.col("high.value") - F.col("_start"), "high.at").alias(
            "high"
        ),
    )
    return group_stats_df.select(
        *keys,
        F.col("low.value").alias("lowest"),
        F.col("low.at").alias("lowest_at"),
        (-F.col("high.value")).alias("highest"),
        F.col("high.at").alias("highest_at"),
        "final",
    )


def _earliest_minimum(value: Column, time_col: str) -> Column:
    return F.min(F.struct(value.alias("value"), F.col(time_col).alias("at")))


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return each group's `rows_cnt` and nearest-rank percentiles, named as in `percentiles`.

    Rows are first aggregated into value counts, reducing each group to its distinct values. This
    suits low-cardinality measurements, such as durations in whole seconds.
    """
    counts_df = df.groupBy(*keys, value_col).count()
    cumulative_df = counts_df.withColumns(
        {
            "_position": running_sum("count", keys, [value_col]),
            "_total": F.sum("count").over(Window.partitionBy(*keys)),
        }
    )

    def compute_percentile(percent: int) -> Column:
        return F.min(
            F.when(
                F.col("_position") * 100 >= F.col("_total") * percent, F.col(value_col)
            )
        )

    return cumulative_df.groupBy(*keys).agg(
        F.sum("count").alias("rows_cnt"),
        *(
            compute_percentile(percent).alias(name)
            for name, percent in percentiles.items()
        ),
    )
