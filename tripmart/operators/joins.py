"""Skew-resistant joins for data where one key holds a large share of the rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.operators.materialize import Measured, checkpoint, materialize_with_stats

# Config key and default for the maximum rows per join key that one shuffle join task should get.
HOT_KEY_SETTING = "spark.tripmart.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 1_000_000

# A stream cannot be counted up front, so every key is salted into this many buckets.
_STREAM_SALTS = 32


@dataclass
class HotKeyConfig:
    """Salting configuration for the hot keys of a shuffle join. Reusable across joins.

    `occurrences` holds the join key columns, with one row per fact or a fact count in the `times`
    column. It is aggregated lazily, at most once. `spread_by` names the columns that distinguish
    facts with the same key, which are hashed into the salt.
    """

    occurrences: DataFrame
    spread_by: Sequence[str]
    times: str | None = None

    @cached_property
    def parts(self) -> DataFrame:
        """The hash and salt bucket count of each key that is too large for one task."""
        conf = self.occurrences.sparkSession.conf
        max_rows = int(conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
        key_hash = F.xxhash64(
            *(name for name in self.occurrences.columns if name != self.times)
        )
        row_count = F.sum(self.times) if self.times else F.count("*")
        buckets_df = self.occurrences.groupBy(key_hash.alias("_hot")).agg(
            F.ceil(row_count / max_rows).alias("_parts")
        )
        return materialize_with_stats(buckets_df.where(F.col("_parts") > 1)).hinted


def join_lookup(
    facts_df: DataFrame,
    lookup: Measured,
    join_keys: Mapping[str, str],
    lookup_cols: Mapping[str, str],
    how: str = "left",
    where: Column | None = None,
    nulls_match: bool = False,
    hot: HotKeyConfig | None = None,
) -> DataFrame:
    """Join a large fact table to a lookup table with few rows per key.

    `join_keys` maps fact columns to the lookup columns they must equal, which must have the same
    type. `lookup_cols` maps the lookup columns to select to their aliases, which the extra join
    condition `where` can reference. `how` is `inner`, `left`, `left_semi` or `left_anti`.

    If its measured size allows, the lookup is broadcast to avoid shuffling the facts. Otherwise
    both sides are shuffled and hot keys are salted. Hot keys are detected by counting the facts,
    unless `hot` provides a cheaper source.
    """
    key_aliases = {fact_col: f"_key_{fact_col}" for fact_col in join_keys}
    lookup_df = lookup.rows.select(
        *(
            F.col(lookup_col).alias(key_aliases[fact_col])
            for fact_col, lookup_col in join_keys.items()
        ),
        *(F.col(lookup_col).alias(alias) for lookup_col, alias in lookup_cols.items()),
    )
    if lookup.fits_broadcast:
        lookup_df = F.broadcast(lookup_df)
    else:
        hot = hot or HotKeyConfig(facts_df.select(*join_keys), facts_df.columns)
        facts_df, lookup_df = _salt_hot_keys(facts_df, lookup_df, key_aliases, hot)
        key_aliases["_salt"] = "_copy"
    key_pairs = [
        (F.col(fact_col), F.col(alias)) for fact_col, alias in key_aliases.items()
    ]
    conditions = [
        left.eqNullSafe(right) if nulls_match else left == right
        for left, right in key_pairs
    ]
    joined_df = facts_df.join(
        lookup_df, conditions if where is None else [*conditions, where], how
    )
    return joined_df.drop("_salt", *key_aliases.values())


def _salt_hot_keys(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Mapping[str, str],
    hot: HotKeyConfig,
) -> tuple[DataFrame, DataFrame]:
    """Add a `_salt` to each fact and replicate each lookup row per salt value, held in `_copy`.

    The bucket count scales with each key's row count, so unskewed keys add no overhead. The salt
    is independent of row order, so a retried task assigns the same buckets. It includes the input
    partition ID so that identical rows are spread out too.
    """
    if facts_df.isStreaming:
        num_buckets = F.lit(_STREAM_SALTS)
    else:
        facts_df = facts_df.join(
            hot.parts, F.xxhash64(*join_keys) == F.col("_hot"), "left"
        )
        lookup_df = lookup_df.join(
            hot.parts, F.xxhash64(*join_keys.values()) == F.col("_hot"), "left"
        )
        num_buckets = F.coalesce("_parts", F.lit(1))
    row_hash = F.xxhash64(*hot.spread_by, F.spark_partition_id())
    salted_df = facts_df.withColumn("_salt", F.pmod(row_hash, num_buckets))
    replicated_df = lookup_df.withColumn(
        "_copy", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_df.drop("_hot", "_parts"), replicated_df.drop("_hot", "_parts")


def semi_join(facts_df: DataFrame, lookup: Measured, key: str) -> DataFrame:
    """Return the facts whose `key` appears in the lookup column of the same name."""
    return join_lookup(facts_df, lookup, {key: key}, {}, "left_semi")


def point_in_time_join(
    facts_df: DataFrame,
    history: Measured,
    join_keys: Mapping[str, str],
    time_col: str,
    lookup_cols: Mapping[str, str],
    hot: HotKeyConfig | None = None,
) -> DataFrame:
    """Enrich each fact with the `history` version that was valid at `time_col`.

    See `join_lookup` for `join_keys`, `lookup_cols` and `hot`. Versions are valid from `valid_from`
    (inclusive) to `valid_to` (exclusive). Unmatched facts get nulls, so no fact is dropped or
    duplicated as long as versions do not overlap.
    """
    cols_with_bounds = {**lookup_cols, "valid_from": "_from", "valid_to": "_to"}
    is_valid = (F.col("_from") <= F.col(time_col)) & (F.col(time_col) < F.col("_to"))
    return join_lookup(
        facts_df, history, join_keys, cols_with_bounds, where=is_valid, hot=hot
    ).drop("_from", "_to")


def with_group_share(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each row's share of its group's `value_col` total. Null keys are grouped like any other.

    A window function would send each group to a single task. Here the totals are partially
    aggregated before the shuffle, and AQE either broadcasts them or splits skewed join partitions.
    """
    df = checkpoint(df)
    key_aliases = {key: f"_group_{key}" for key in keys}
    totals_df = (
        df.groupBy(*keys)
        .agg(F.sum(value_col).alias("_total"))
        .withColumnsRenamed(key_aliases)
    )
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    share = F.try_divide(value_col, "_total").alias(output_col)
    return df.join(totals_df, conditions, "left").select(*df.columns, share)
