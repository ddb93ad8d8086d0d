"""Operators for unioning DataFrames and replicating rows."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_REPEATS_PER_BLOCK = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repeat_rows(df: DataFrame, times: Column) -> DataFrame:
    """Repeat each row `times` times, splitting large repeat counts across tasks to avoid skew."""
    with_counts = df.withColumn("_times", times).where(F.col("_times") > 0)
    block_starts = F.sequence(F.lit(1), F.col("_times"), F.lit(_REPEATS_PER_BLOCK))
    blocks = with_counts.withColumn("_start", F.explode(block_starts)).repartition(
        *df.columns, "_start"
    )
    block_end = F.least(F.col("_start") + _REPEATS_PER_BLOCK - 1, F.col("_times"))
    repeated = blocks.withColumn("_repeat", F.explode(F.sequence("_start", block_end)))
    return repeated.select(df.columns)
