"""Count the tokens in a corpus and sum a model's per-token values for each document.

A bounded number of the most frequent tokens are broadcast for map-side lookup. The rest are joined
to the model. This supports models of any size without truncation and avoids join skew on hot keys.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.words import to_list_array
from tripmart.operators.materialize import spill_to_parquet

# Longer tokens always go through the join, which bounds the broadcast size.
_LOOKUP_BYTES_PER_TOKEN = 64

# Larger chunks produce fewer partial counts to merge, while smaller ones use less memory.
_COUNTED_BYTES, _SUMMED_BYTES = 1 << 20, 1 << 18


@dataclass(frozen=True)
class Tokenization:
    """A tokenizer function and the Spark type of its tokens.

    `split` takes an array of texts and an approximate chunk size in bytes. It yields chunks in row
    order, each a pair of the tokens' row indices and the tokens.
    """

    split: Callable[[pa.Array, int], Iterator[tuple[np.ndarray, pa.Array]]]
    token_type: str


def count_tokens(texts: DataFrame, tokenization: Tokenization) -> DataFrame:
    """Count each distinct `token` in `text` over all rows (`uses`) and `is_training` rows (`count`)."""

    def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_training = batch["is_training"].to_numpy(zero_copy_only=False)
            for row_indices, tokens in tokenization.split(
                batch["text"], _COUNTED_BYTES
            ):
                encoded = tokens.dictionary_encode()
                codes = encoded.indices.to_numpy()
                total_counts = np.bincount(codes)
                train_counts = np.bincount(
                    codes[is_training[row_indices]], minlength=len(total_counts)
                )
                yield pa.record_batch(
                    {
                        "token": encoded.dictionary,
                        "uses": total_counts,
                        "count": train_counts,
                    }
                )

    schema = f"token {tokenization.token_type}, uses long, count long"
    partial_counts = texts.select("text", "is_training").mapInArrow(
        count_chunks, schema
    )
    totals = (F.sum(name).alias(name) for name in ("uses", "count"))
    return spill_to_parquet(partial_counts.groupBy("token").agg(*totals))


def sum_over_tokens(
    texts: DataFrame,
    models: Sequence[tuple[Tokenization, DataFrame]],
    max_broadcast_tokens: int,
) -> DataFrame:
    """Replace each row's `text` with the sums of the models' values over its tokens.

    Each model must contain every `token` in the texts, its `uses`, and numeric value columns. The
    sums are named after those columns. At most `max_broadcast_tokens` tokens are broadcast per
    model. The limit is halved for binary tokens, which use more task memory than numeric ones.
    """
    output_columns = [name for name in texts.columns if name != "text"]
    partial_sums = [
        _sum_frequent_tokens(tokenization, model, max_broadcast_tokens).alias(
            f"_model_{index}"
        )
        for index, (tokenization, model) in enumerate(models)
    ]
    with_row_ids = texts.select(
        *output_columns, *partial_sums, F.monotonically_increasing_id().alias("_row")
    )
    result = materialized = spill_to_parquet(with_row_ids)
    for index, (_, model) in enumerate(models):
        partial_result, value_names = F.col(f"_model_{index}"), _value_names(model)
        rare_tokens = materialized.select(
            "_row", F.explode(partial_result["rare"]).alias("token")
        ).join(model, "token")
        rare_sums = rare_tokens.groupBy("_row").agg(
            *(F.sum(name).alias(name) for name in value_names)
        )
        totals = {
            name: partial_result[name] + F.zeroifnull(name) for name in value_names
        }
        result = result.join(rare_sums, "_row", "left").withColumns(totals)
        output_columns += value_names
    return result.select(*output_columns)


def _value_names(model: DataFrame) -> list[str]:
    return [name for name in model.columns if name not in ("token", "uses")]


def _sum_frequent_tokens(
    tokenization: Tokenization, model: DataFrame, max_broadcast_tokens: int
) -> Column:
    """Return a struct of each text's sums over frequent tokens and its remaining `rare` tokens."""
    value_names = _value_names(model)
    max_tokens = (
        max_broadcast_tokens // 2
        if tokenization.token_type == "binary"
        else max_broadcast_tokens
    )
    broadcast_lookup = model.sparkSession.sparkContext.broadcast(
        _collect_frequent_tokens(model, max_tokens)
    )
    fields = [
        *(f"{name} double" for name in value_names),
        f"rare array<{tokenization.token_type}>",
    ]

    @F.arrow_udf(", ".join(fields))
    def sum_frequent(texts: pa.Array) -> pa.Array:
        lookup = broadcast_lookup.value
        values = [np.append(lookup[name].to_numpy(), 0.0) for name in value_names]
        sums = np.zeros((len(value_names), len(texts)))
        rare_tokens = []
        rare_counts = np.zeros(len(texts), np.int64)
        for row_indices, tokens in tokenization.split(texts, _SUMMED_BYTES):
            lookup_indices = lookup.index.get_indexer(
                tokens.to_numpy(zero_copy_only=False)
            )
            sums += [
                np.bincount(row_indices, column[lookup_indices], len(texts))
                for column in values
            ]
            missing = np.flatnonzero(lookup_indices < 0)
            rare_tokens.append(tokens.take(missing))
            rare_counts += np.bincount(row_indices[missing], minlength=len(texts))
        rare_by_row = to_list_array(pa.concat_arrays(rare_tokens), rare_counts)
        return pa.StructArray.from_arrays([*sums, rare_by_row], [*value_names, "rare"])

    return sum_frequent("text")


def _collect_frequent_tokens(model: DataFrame, max_tokens: int) -> pd.DataFrame:
    """Collect up to `max_tokens` frequent tokens, using a histogram of `uses` to avoid a sort."""
    short_tokens = model.where(
        F.octet_length(F.col("token").cast("string")) <= _LOOKUP_BYTES_PER_TOKEN
    )
    bucket = F.floor(8 * F.log2("uses"))
    histogram = sorted(short_tokens.groupBy(bucket).count().collect(), reverse=True)
    cum_counts = accumulate(count for _, count in histogram)
    top_buckets = [
        value
        for (value, _), total in zip(histogram, cum_counts, strict=True)
        if total <= max_tokens
    ]
    return (
        short_tokens.where(bucket.isin(top_buckets))
        .drop("uses")
        .toArrow()
        .to_pandas()
        .set_index("token")
    )
