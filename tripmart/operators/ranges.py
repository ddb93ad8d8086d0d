"""Range partitioning that shuffles wide rows as compressed columnar blocks.

A row-based shuffle takes several times the data's Parquet size, because repeated names and
coordinates are serialized in full. This module has no imports from the package, so it can be
shipped to executors on its own.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each range should be large enough to justify a task and small enough to sort in memory.
_LEAST_RANGE_ROWS = 25_000
_MOST_RANGE_ROWS = 500_000
_LEAST_SAMPLE, _SAMPLE_PER_RANGE = 10_000, 20

# Uncompressed bytes a task buffers while splitting rows into blocks or merging blocks.
_BUFFER_BYTES = 48 * 1024 * 1024


def repartition_by_range(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition the rows by the `order` columns, like `repartitionByRange`.

    The partition count scales with the row count. The input is evaluated twice: the first pass
    samples just the `order` columns, and the sample affects only the range boundaries.
    """
    bounds = _compute_range_bounds(rows.select(*order))
    if not bounds.num_rows:
        return rows.repartition(1)
    blocks_df = rows.mapInArrow(partial(_pack, bounds=bounds), "part int, block binary")
    shuffled_df = blocks_df.repartitionById(bounds.num_rows + 1, "part")
    return shuffled_df.mapInArrow(_unpack, rows.schema.toNullable())


def _compute_range_bounds(keys_df: DataFrame) -> pa.Table:
    """Return the inclusive upper bound of every range except the last."""
    spark = keys_df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sample_size = max(_LEAST_SAMPLE, _SAMPLE_PER_RANGE * shuffle_partitions)
    sample = (
        keys_df.withColumn("_draw", F.rand(0))
        .orderBy("_draw")
        .limit(sample_size)
        .toArrow()
    )
    # The k smallest uniform draws also give an estimate of the row count (k-minimum values).
    row_count = (
        sample.num_rows
        if sample.num_rows < sample_size
        else sample_size / pc.max(sample["_draw"]).as_py()
    )
    parallelism = max(spark.sparkContext.defaultParallelism, 4)
    target_ranges = max(
        math.ceil(row_count / _MOST_RANGE_ROWS),
        min(int(row_count / _LEAST_RANGE_ROWS), parallelism),
    )
    num_ranges = min(target_ranges, sample_size // _SAMPLE_PER_RANGE)
    sample = sample.drop_columns("_draw")
    bound_indices = [sample.num_rows * i // num_ranges for i in range(1, num_ranges)]
    return sample.take(_sort_indices(sample)[bound_indices])


def _sort_indices(keys: pa.Table) -> np.ndarray:
    sort_keys = [(name, "ascending") for name in keys.column_names]
    return pc.sort_indices(keys, sort_keys, null_placement="at_start").to_numpy()


def _pack(
    batches: Iterable[pa.RecordBatch], bounds: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Pack a task's rows into compressed blocks, each tagged with its target partition ID.

    Like `_unpack`, this buffers the compressed blocks until the input is exhausted, so the Python
    worker's socket is never full in both directions at once.
    """
    blocks = defaultdict(list)
    unique_col = bounds.column_names[-1]
    for rows in _buffer_batches(batches):
        keys = rows.select(bounds.column_names)
        # Sort the bounds together with the rows to find the split points.
        sorted_indices = _sort_indices(
            pa.concat_tables([keys, bounds.cast(keys.schema)])
        )
        split_points = [
            -1,
            *np.flatnonzero(sorted_indices >= rows.num_rows),
            len(sorted_indices),
        ]
        rows = _apply_timestamp_deltas(
            rows, pc.subtract, reversed(_delta_column_indices(rows.schema))
        )
        for partition_id, (prev_end, end) in enumerate(pairwise(split_points)):
            if end > prev_end + 1:
                blocks[partition_id].append(
                    _compress_block(
                        rows.take(sorted_indices[prev_end + 1 : end]), unique_col
                    )
                )
    for partition_id in sorted(blocks):
        for block in _coalesce_blocks(blocks.pop(partition_id), unique_col):
            yield pa.record_batch(
                {"part": pa.array([partition_id], pa.int32()), "block": [block]}
            )


def _coalesce_blocks(blocks: list[bytes], unique_col: str) -> Iterable[bytes]:
    """Merge blocks into as few as the buffer size allows.

    Each block stores its own dictionaries of names and coordinates. A larger table has more ranges
    and so smaller blocks per buffer, which would raise the per-row overhead without merging.
    """
    if len(blocks) == 1:
        return blocks
    batches = (
        batch for block in blocks for batch in _decompress_block(block).to_batches()
    )
    return (_compress_block(rows, unique_col) for rows in _buffer_batches(batches))


def _unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in list(batches):
        for block in batch["block"]:
            rows = _decompress_block(block.as_buffer())
            yield from _apply_timestamp_deltas(
                rows, pc.add, _delta_column_indices(rows.schema)
            ).to_batches(10_000)


def _buffer_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BUFFER_BYTES:
            rows = pa.Table.from_batches(buffer).combine_chunks()
            buffer = []
            buffered_bytes = 0
            yield rows
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()


def _compress_block(rows: pa.Table, unique_col: str) -> bytes:
    """Serialize the rows as a compressed Parquet block.

    Timestamps and `unique_col` have high cardinality, so they are not dictionary-encoded.
    """
    encodings = {
        field.name: "BYTE_STREAM_SPLIT" for field in rows.schema if _is_timestamp(field)
    }
    is_string = rows[unique_col].type in (pa.string(), pa.large_string())
    encodings.setdefault(
        unique_col, "DELTA_LENGTH_BYTE_ARRAY" if is_string else "PLAIN"
    )
    sink = pa.BufferOutputStream()
    pq.write_table(
        rows,
        sink,
        compression="zstd",
        use_dictionary=[name for name in rows.column_names if name not in encodings],
        column_encoding=encodings,
        write_statistics=False,
    )
    return sink.getvalue().to_pybytes()


def _decompress_block(block: bytes | pa.Buffer) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(block)).read(use_threads=False)


def _is_timestamp(field: pa.Field) -> bool:
    return pa.types.is_timestamp(field.type)


def _delta_column_indices(schema: pa.Schema) -> list[int]:
    """Return the indices to delta-encode: timestamp columns that directly follow another."""
    return [
        index
        for index, pair in enumerate(pairwise(schema), 1)
        if all(map(_is_timestamp, pair))
    ]


def _apply_timestamp_deltas(
    rows: pa.Table, shift: Callable, col_indices: Iterable[int]
) -> pa.Table:
    """Delta-encode or decode timestamps by subtracting or adding the preceding column.

    Both operations wrap on overflow, so the round trip is lossless.
    """
    for index in col_indices:
        field = rows.field(index)
        base = rows[index - 1].cast(pa.int64()).fill_null(0)
        shifted = shift(rows[index].cast(pa.int64()), base)
        rows = rows.set_column(index, field, shifted.cast(field.type))
    return rows
