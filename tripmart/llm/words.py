"""Vectorized word tokenization and hashing with NumPy over the bytes of an Arrow batch."""

import re
from collections.abc import Iterator
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Tasks process texts in chunks of this size to keep intermediate arrays small.
CHUNK_BYTES = 1 << 20

# Constants of the SplitMix64 generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_SPLITMIX_ROUNDS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))


def byte_class(pattern: bytes) -> np.ndarray:
    """Build a boolean lookup table of which of the 256 byte values match the pattern."""
    return np.array(
        [bool(re.fullmatch(pattern, bytes([value]))) for value in range(256)]
    )


NOT_WHITE_SPACE = byte_class(rb"[^\x20\x09-\x0D]")


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets, including the final end offset. Texts must be non-null."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunk_texts(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, pa.Array]]:
    """Yield (start row, chunk) pairs of at most `max_bytes`. An oversized text gets its own chunk."""
    _, offsets = text_bytes(texts)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield start, texts.slice(start, stop - start)
        start = stop


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - np.cumsum(lengths) + lengths, lengths
    )


def to_list_array(values: pa.Array, lengths: np.ndarray) -> pa.Array:
    """Group consecutive values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    for shift, factor in _SPLITMIX_ROUNDS:
        values = (values ^ values >> shift) * np.uint64(factor)
    return values ^ values >> 31


def sliding_reduce(ufunc: np.ufunc, values: np.ndarray, window_size: int) -> np.ndarray:
    """Reduce each sliding window of `window_size` values with `ufunc`, such as `np.minimum`."""
    num_windows = max(len(values) - window_size + 1, 0)
    return reduce(
        ufunc, (values[shift : shift + num_windows] for shift in range(window_size))
    )


class WordIndex:
    """An index of words, numbered consecutively across texts. A word is a run of `word_bytes`.

    Word `i` is `data[starts[i]:ends[i]]` and belongs to text `owners[i]`. Text `t` starts at byte
    `offsets[t]`, is followed by a newline, and has `counts[t]` words starting at index `firsts[t]`.
    """

    def __init__(self, texts: pa.Array, word_bytes: np.ndarray = NOT_WHITE_SPACE):
        terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        self.data, self.offsets = text_bytes(terminated)
        self._edges = np.flatnonzero(np.diff(word_bytes[self.data], prepend=False))
        self.starts, self.ends = self._edges[::2], self._edges[1::2]
        self.firsts = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.firsts)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return self.firsts[1:][self.owners] - np.arange(len(self))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed in 8-byte blocks."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        num_blocks = (self.ends - self.starts + 7) // 8
        block_offsets = np.repeat(self.starts, num_blocks) + 8 * concat_ranges(
            np.zeros_like(num_blocks), num_blocks
        )
        remaining_bytes = (np.repeat(self.ends, num_blocks) - block_offsets).astype(
            np.uint64
        )
        block_values = uint64_view[block_offsets] << 64 - 8 * np.minimum(
            remaining_bytes, 8
        )
        block_hashes = mix64(block_values + remaining_bytes * np.uint64(_GOLDEN_GAMMA))
        return np.add.reduceat(block_hashes, np.cumsum(num_blocks) - num_blocks)

    def span_hashes(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return a position-independent rolling hash of each word span `[start, end)`."""
        prefix_sums, inverse_powers = self._rolling
        return (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]

    def gram_hashes(self, n: int) -> np.ndarray:
        """Hash every word n-gram. Use `remaining` to identify those that cross text boundaries."""
        return self.span_hashes(slice(0, max(len(self) - n + 1, 0)), slice(n, None))

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices as strings."""
        boundaries = pa.py_buffer(np.append(self._edges, len(self.data)))
        with_separators = pa.LargeStringArray.from_buffers(
            2 * len(self), boundaries, pa.py_buffer(self.data)
        )
        return with_separators.take(2 * indices).cast(pa.string())

    @cached_property
    def _rolling(self) -> tuple[np.ndarray, np.ndarray]:
        powers, inverse_powers = (
            np.cumprod(np.full(len(self), base, np.uint64))
            for base in (_GOLDEN_GAMMA, pow(_GOLDEN_GAMMA, -1, 1 << 64))
        )
        return np.append(np.uint64(0), np.cumsum(self.hashes * powers)), inverse_powers
