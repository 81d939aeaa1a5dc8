"""A word-level suffix array over one corpus shard, with vectorized multi-pattern search."""

from __future__ import annotations

import numpy as np

from fieldledger.llm.arrays import (
    count_matching_elements,
    find_equal_runs,
    find_in_sorted,
)

_UNKNOWN_SYMBOL = -1


class SuffixArray:
    """Suffix array built from concatenated word hashes and the boundary offsets of each text.

    Each text ends with a unique sentinel that sorts before all words, so matches never cross text boundaries.
    """

    def __init__(self, hashes: np.ndarray, bounds: np.ndarray):
        self._n_texts = len(bounds) - 1
        self._vocabulary, word_ids = np.unique(hashes, return_inverse=True)
        self._starts = bounds[:-1] + np.arange(self._n_texts)
        self.symbols = np.insert(
            word_ids + self._n_texts, bounds[1:], np.arange(self._n_texts)
        )
        self.order = _sort_suffixes(self.symbols)

    def encode(self, hashes: np.ndarray) -> np.ndarray:
        """Map word hashes to this shard's symbols. Out-of-vocabulary words never match."""
        word_ids = find_in_sorted(self._vocabulary, hashes)
        return np.where(word_ids >= 0, word_ids + self._n_texts, _UNKNOWN_SYMBOL)

    def locate(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the text in which each suffix starts, and its position within that text."""
        text_indices = np.searchsorted(self._starts, suffixes, side="right") - 1
        return text_indices, suffixes - self._starts[text_indices]

    def bisect(
        self,
        query: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        after: bool = False,
    ) -> np.ndarray:
        """Return the lower bound (upper if ``after``) in ``order`` of each pattern ``query[start:start + length]``."""
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.order))
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            start = starts[active]
            length = lengths[active]
            suffix = self.order[middle]
            lcp = count_matching_elements(self.symbols, suffix, query, start, length)
            is_smaller = (
                self.symbols[suffix + lcp] < query[start + np.minimum(lcp, length - 1)]
            )
            search_right = np.where(lcp == length, after, is_smaller)
            low[active[search_right]], high[active[~search_right]] = (
                middle[search_right] + 1,
                middle[~search_right],
            )
        return low

    def longest_prefixes(
        self, query: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the word count of each pattern's longest prefix in the shard, and a suffix that starts with it."""
        insertion_points = self.bisect(query, starts, lengths)
        left, right = (
            self.order[neighbour.clip(0, len(self.order) - 1)]
            for neighbour in (insertion_points - 1, insertion_points)
        )
        left_lcp, right_lcp = (
            count_matching_elements(self.symbols, neighbour, query, starts, lengths)
            for neighbour in (left, right)
        )
        return np.maximum(left_lcp, right_lcp), np.where(
            left_lcp > right_lcp, left, right
        )


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only those that are still tied (Larsson and Sadakane, 2007)."""
    size = len(symbols)
    order = np.arange(size)
    rank = np.empty(size, np.int64)
    tied = np.arange(size)
    keys = symbols * size + np.append(symbols[1:], 0)
    prefix_length = 2
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = order[tied][key_order]
        run_starts, counts = find_equal_runs(keys[key_order])
        rank[order[tied]] = np.repeat(tied[run_starts], counts)
        tied = tied[np.repeat(counts > 1, counts)]
        keys = rank[order[tied]] * size + rank[order[tied] + prefix_length]
        prefix_length = 2 * prefix_length
    return order
