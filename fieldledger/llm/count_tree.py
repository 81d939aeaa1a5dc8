"""An R-tree over sets, each represented by a vector of its token counts per hash bucket.

Within a bucket, two sets share at most the smaller count, so the sum of the element-wise minima is an upper bound on
their overlap (Zhang, Wu, Wang and Xing, "A transformation-based framework for KNN set similarity search", 2020).
"""

from __future__ import annotations

import numpy as np

FANOUT = 16


def meets_jaccard_threshold(
    overlap: np.ndarray, size: int, other_sizes: np.ndarray, min_percent: int
) -> np.ndarray:
    """Check whether the Jaccard similarity is at least ``min_percent``, using integer arithmetic."""
    return 100 * overlap >= min_percent * (size + other_sizes - overlap)


class CountTree:
    """A bulk-loaded R-tree of count vectors, with the set size as an extra dimension.

    Each bounding box stores only its best-case corner for a match: the maximum counts and the minimum size.
    """

    def __init__(self, counts: np.ndarray, sizes: np.ndarray):
        self._order = _bulk_load_order(
            np.column_stack((counts, sizes)), np.arange(len(sizes))
        )
        self._levels = [(counts[self._order], sizes[self._order])]
        while len(self._levels[0][1]) > FANOUT:
            max_counts, min_sizes = self._levels[0]
            child_offsets = np.arange(0, len(min_sizes), FANOUT)
            boxes = np.maximum.reduceat(max_counts, child_offsets), np.minimum.reduceat(
                min_sizes, child_offsets
            )
            self._levels.insert(0, boxes)

    def candidates(self, counts: np.ndarray, size: int, min_percent: int) -> np.ndarray:
        """Return the indices of sets whose upper bound on similarity to the query is at least ``min_percent``."""
        nodes = np.zeros(1, np.int64)
        for max_counts, min_sizes in self._levels:
            nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            nodes = nodes[nodes < len(min_sizes)]
            overlap = np.minimum(max_counts[nodes], counts).sum(axis=1)
            nodes = nodes[
                meets_jaccard_threshold(
                    overlap, size, np.maximum(min_sizes[nodes], overlap), min_percent
                )
            ]
        return self._order[nodes]


def _bulk_load_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order points for spatial locality by recursively splitting the widest axis at a subtree boundary."""
    if len(indices) <= FANOUT:
        return indices
    subtree_size = FANOUT
    while subtree_size * FANOUT < len(indices):
        subtree_size *= FANOUT
    split = -(-len(indices) // subtree_size) // 2 * subtree_size
    widest_axis = np.ptp(points[indices], axis=0).argmax()
    indices = indices[np.argsort(points[indices, widest_axis], kind="stable")]
    return np.concatenate(
        (
            _bulk_load_order(points, indices[:split]),
            _bulk_load_order(points, indices[split:]),
        )
    )
