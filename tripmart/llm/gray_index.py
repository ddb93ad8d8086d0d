"""A hierarchical index of 64-bit fingerprints in Gray code order, for Hamming distance search.

Adjacent fingerprints in Gray code order share many bits. Each group of siblings has a parent that
stores their common bits, recursively up to the root. A node stores only the bits not covered by an
ancestor, so bit differences from a query accumulate along a path and equal the exact distance at a
leaf. See Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries
Over MapReduce".
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_FAN_OUT = 4

# Maximum number of search paths expanded per batch.
_PATH_BATCH_SIZE = 1 << 14


class _Level(NamedTuple):
    """A tree level whose nodes each cover `span` fingerprints, with one row per sibling group."""

    masks: np.ndarray
    patterns: np.ndarray
    span: int


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each code in the reflected binary Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ codes >> shift
    return codes


class GrayIndex:
    """An index of unsigned fingerprints, stored in Gray code order as `codes`."""

    def __init__(self, fingerprints: np.ndarray):
        self.codes = fingerprints[np.argsort(gray_rank(fingerprints))]
        self._levels: list[_Level] = []
        and_bits = or_bits = self.codes
        while len(and_bits) > 1:
            child_and_bits = _group_siblings(and_bits)
            child_or_bits = _group_siblings(or_bits)
            and_bits = np.bitwise_and.reduce(child_and_bits, axis=1)
            or_bits = np.bitwise_or.reduce(child_or_bits, axis=1)
            masks = ~(child_and_bits ^ child_or_bits) & (and_bits ^ or_bits)[:, None]
            self._levels.insert(
                0, _Level(masks, child_and_bits & masks, _FAN_OUT ** len(self._levels))
            )

    def near_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the index pairs of all codes within `max_distance`, in bounded-size batches.

        Each code is queried only against the codes before it, so each pair is emitted once.
        """
        count = len(self.codes)
        stack = [
            (0, np.arange(count), np.zeros(count, np.int64), np.zeros(count, np.uint8))
        ]
        while stack and self._levels:
            depth, *paths = stack.pop()
            if len(paths[0]) > _PATH_BATCH_SIZE:
                stack.append((depth, *(values[_PATH_BATCH_SIZE:] for values in paths)))
            queries, nodes, distances = (values[:_PATH_BATCH_SIZE] for values in paths)
            if depth == len(self._levels):
                yield queries, nodes
                continue
            masks, patterns, span = self._levels[depth]
            diff_bits = (
                self.codes[queries, None] ^ patterns.take(nodes, 0)
            ) & masks.take(nodes, 0)
            distances = (np.bitwise_count(diff_bits) + distances[:, None]).ravel()
            candidates = np.flatnonzero(distances <= max_distance)
            path_indices, child_indices = np.divmod(candidates, _FAN_OUT)
            queries = queries[path_indices]
            nodes = nodes[path_indices] * _FAN_OUT + child_indices
            preceding = np.flatnonzero(nodes * span < queries)
            stack.append(
                (
                    depth + 1,
                    queries[preceding],
                    nodes[preceding],
                    distances[candidates[preceding]],
                )
            )


def _group_siblings(values: np.ndarray) -> np.ndarray:
    return np.pad(values, (0, -len(values) % _FAN_OUT), "edge").reshape(-1, _FAN_OUT)
