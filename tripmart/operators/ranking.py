"""Top-N selection and deduplication per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `limit` rows per group, with a 1-based row number in `rank_col`.

    Spark applies the limit within each task before the shuffle, so even a very large group
    shuffles only a few rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_df = df.withColumn(rank_col, row_number).where(F.col(rank_col) <= limit)
    return top_df.withColumn(rank_col, F.col(rank_col).cast("long"))


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the highest `order` values. Nulls rank lowest."""
    descending = [F.desc_nulls_last(column) for column in order]
    return top_per_group(df, keys, descending, 1, "_rank").drop("_rank")
