"""Cosine similarity of embeddings, computed in double precision regardless of input type."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.llm.words import to_list_array, text_bytes

# Number of matrix rows per batch when computing similarities.
_BATCH_ROWS = 256


def is_valid_vector(embedding: Column) -> Column:
    """Check that a vector is non-null, non-zero and has only finite components."""
    is_finite = F.forall(embedding, lambda value: F.abs(value) < float("inf"))
    return F.coalesce(
        is_finite & F.exists(embedding, lambda value: value != 0), F.lit(False)
    )


def l2_normalise(embedding: Column) -> Column:
    """Scale a vector to unit length."""

    @F.arrow_udf("array<double>")
    def unit_vector(vectors: pa.Array) -> pa.Array:
        values, sizes, _ = _flatten_and_normalise(vectors)
        return to_list_array(pa.array(values), sizes)

    return unit_vector(embedding)


def cosine(left_column: Column | str, right_column: Column | str) -> Column:
    """Compute the cosine similarity of two vectors of the same dimension."""

    @F.arrow_udf("double")
    def cosine_similarity(left_vectors: pa.Array, right_vectors: pa.Array) -> pa.Array:
        (left, _, starts), (right, _, _) = _flatten_and_normalise(
            left_vectors
        ), _flatten_and_normalise(right_vectors)
        return pa.array(np.add.reduceat(left * right, starts))

    return cosine_similarity(left_column, right_column)


def to_unit_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack vectors of the same dimension into a matrix with L2-normalised rows."""
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return _flatten_and_normalise(combined)[0].reshape(len(vectors), -1)


def encode_half_precision(vectors: pa.Array) -> pa.Array:
    """L2-normalise each vector and encode it as float16 binary, two bytes per component."""
    values, _, starts = _flatten_and_normalise(vectors)
    offsets = 2 * np.append(starts, len(values)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.astype("<f2"))]
    return pa.BinaryArray.from_buffers(pa.binary(), len(vectors), buffers)


def decode_half_precision(vectors: pa.Array) -> np.ndarray:
    """Decode the output of `encode_half_precision` into a matrix with L2-normalised rows."""
    matrix = (
        text_bytes(vectors)[0].view("<f2").astype(np.float64).reshape(len(vectors), -1)
    )
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def find_similar_pairs(
    left: np.ndarray, right: np.ndarray, threshold: float | np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of unit vector pairs with similarity >= `threshold`, in bounded batches."""
    for start in range(0, len(left), _BATCH_ROWS):
        rows, columns = np.nonzero(
            left[start : start + _BATCH_ROWS] @ right.T >= threshold
        )
        yield rows + start, columns


def _flatten_and_normalise(
    vectors: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened, L2-normalised components with each vector's size and start offset.

    Dividing by the largest absolute component first prevents overflow and underflow when squaring.
    """
    values = vectors.flatten().to_numpy().astype(np.float64)
    sizes = vectors.value_lengths().to_numpy()
    starts = np.cumsum(sizes) - sizes
    values /= np.repeat(np.maximum.reduceat(np.abs(values), starts), sizes)
    values /= np.repeat(np.sqrt(np.add.reduceat(values * values, starts)), sizes)
    return values, sizes, starts
