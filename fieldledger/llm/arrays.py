"""NumPy helpers for ragged arrays, where many short lists are stored as one flat array."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers with full avalanche."""
    values = values ^ (values >> np.uint64(30))
    for multiplier, shift in zip(_MULTIPLIERS, (27, 31)):
        values *= multiplier
        values ^= values >> np.uint64(shift)
    return values


def hash_with_tags(hashes: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Combine each hash with a small integer tag into a single hash."""
    return hashes + tags.astype(np.uint64) * GOLDEN_GAMMA


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list in the flat array, followed by the end offset of the last list."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_equal_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions inside at least one half-open span."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def find_in_sorted(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in a sorted array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)


def count_matching_elements(
    left: np.ndarray,
    left_starts: np.ndarray,
    right: np.ndarray,
    right_starts: np.ndarray,
    max_lengths: np.ndarray,
    step: int = 1,
) -> np.ndarray:
    """Count consecutive matches from each pair of start positions, up to ``max_lengths``. A step of -1 scans backward."""
    lengths = np.zeros(len(left_starts), np.int64)
    active = np.flatnonzero(max_lengths > 0)
    offset = 0
    while len(active):
        active = active[
            left[left_starts[active] + step * offset]
            == right[right_starts[active] + step * offset]
        ]
        offset += 1
        lengths[active] = offset
        active = active[max_lengths[active] > offset]
    return lengths


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices, each with a total weight below ``limit`` when its last element is excluded."""
    starts, _ = find_equal_runs(lengths_to_offsets(weights)[:-1] // limit)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(weights)])
    )


def list_lengths(list_array: pa.Array) -> np.ndarray:
    """Return the length of each Arrow list, treating null lists as empty."""
    return list_array.value_lengths().fill_null(0).to_numpy()


def to_list_array(
    parent_indices: np.ndarray, n_lists: int, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Build an Arrow array of ``n_lists`` lists of structs, grouped by ``parent_indices``, which must be ascending."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(parent_indices, minlength=n_lists)).astype(
            np.int32
        ),
        structs,
    )
