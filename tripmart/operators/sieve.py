"""Prefiltering of wide rows for exact comparison, shuffling only their hashes."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.operators.materialize import materialize_with_stats

# The Bloom filter has at most 2**20 64-bit words. Its false positive rate is about 1 in 3,000
# with one million entries, and 1 in 20 with ten million.
_WORD_BITS = 20
_NUM_HASH_PROBES = 3


def short_hash(column: Column | str) -> Column:
    """Return a 40-bit hash, which is cheap to shuffle and mostly unique over billions of values."""
    return F.shiftrightunsigned(F.xxhash64(column), 24)


def find_duplicate_hashes(rows: DataFrame, column: Column | str) -> DataFrame:
    """Return each `short_hash` that repeats among the column's non-null values, as `hash`."""
    counts_df = (
        rows.where(F.isnotnull(column))
        .groupBy(short_hash(column).alias("hash"))
        .count()
    )
    return counts_df.where(F.col("count") > 1).select("hash")


class BloomFilter:
    """A Bloom filter over the `hash` column, with some false positives but no false negatives.

    Its size is bounded, so it is always broadcast. More entries only raise the false positive rate.
    """

    def __init__(self, hashes_df: DataFrame):
        word_index, mask = _word_index_and_mask(F.col("hash"))
        words = materialize_with_stats(
            hashes_df.groupBy(word_index.alias("_word")).agg(
                F.bit_or(mask).alias("_bits")
            )
        )
        self._words = F.broadcast(words.rows)
        self.is_empty = not words.count

    def split(self, rows: DataFrame, hash_expr: Column) -> tuple[DataFrame, DataFrame]:
        """Split the rows into possible matches and definite non-matches, without a shuffle."""
        if self.is_empty:
            return rows.limit(0), rows
        word_index, mask = _word_index_and_mask(F.col("_hash"))
        probed_df = rows.withColumn("_hash", hash_expr).join(
            self._words, word_index == F.col("_word"), "left"
        )
        might_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        input_cols = rows.columns
        return probed_df.where(might_match).select(input_cols), probed_df.where(
            ~might_match
        ).select(input_cols)


def _word_index_and_mask(hash_expr: Column) -> tuple[Column, Column]:
    """Return a hash's word index and its bit mask within that word."""
    bit_offsets = (
        F.shiftright(hash_expr, _WORD_BITS + 6 * probe).bitwiseAND(63).cast("int")
        for probe in range(_NUM_HASH_PROBES)
    )
    masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), offset)
        for offset in bit_offsets
    )
    return hash_expr.bitwiseAND(2**_WORD_BITS - 1), reduce(
        lambda a, b: a.bitwiseOR(b), masks
    )
