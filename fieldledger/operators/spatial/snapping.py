"""Snap rounding (Hobby, 1999), for the rare polygon whose exact repair can't be represented in double precision."""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import groupby

import numpy as np

# With at most 2**_GRID_BITS grid steps across a polygon, orientation tests are exact in double precision.
_GRID_BITS = 25
# Limit on the magnitude of a length's binary exponent, so that squaring it can't overflow or underflow a double.
_MAX_EXPONENT = 480


def snap_round(
    rings: list[list[tuple[Fraction, Fraction]]],
) -> list[list[tuple[Fraction, Fraction]]]:
    """Snap the rings to a grid so that they intersect only at vertices.

    Cells containing a vertex or an intersection are hot, and each edge is routed through the centres of the hot
    cells it traverses. Returns an empty list if the rings are too large or small for their area to fit in a double.
    """
    axes = [
        [float(value) / 2 for value in axis]
        for axis in zip(*(point for ring in rings for point in ring))
    ]
    extent_exponent = math.frexp(max(max(axis) - min(axis) for axis in axes))[1] + 1
    if abs(extent_exponent) > _MAX_EXPONENT:
        return []
    min_step = max(math.ulp(value) for axis in axes for value in axis) * 4
    step = max(Fraction(2) ** (extent_exponent - _GRID_BITS), Fraction(min_step))
    paths = [
        np.array(
            [[round(value / step) for value in point] for point in [*ring, ring[0]]]
        )
        for ring in rings
    ]

    starts = np.concatenate([path[:-1] for path in paths])
    ends = np.concatenate([path[1:] for path in paths])
    intersections = [
        cell
        for a, b in zip(starts, ends)
        for cell in _find_intersection_cells(a, b, starts, ends)
    ]
    hot_cells = np.unique([*starts, *intersections], axis=0)
    snapped_paths = (
        [
            cell
            for a, b in zip(path, path[1:])
            for cell in _find_traversed_cells(a, b, hot_cells)
        ]
        for path in paths
    )
    return [
        [(x * step, y * step) for (x, y), _ in groupby(snapped_path)]
        for snapped_path in snapped_paths
    ]


def _cross_product(a: np.ndarray, b: np.ndarray, p: np.ndarray) -> np.ndarray:
    return (b - a)[..., 0] * (p - a)[..., 1] - (b - a)[..., 1] * (p - a)[..., 0]


def _find_intersection_cells(
    a: np.ndarray, b: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[list[int]]:
    cross_a = _cross_product(starts, ends, a)
    cross_b = _cross_product(starts, ends, b)
    straddles = (
        np.sign(_cross_product(a, b, starts)) * np.sign(_cross_product(a, b, ends)) < 0
    )
    intersects = straddles & (np.sign(cross_a) * np.sign(cross_b) < 0)
    t_values = map(
        Fraction, cross_a[intersects].tolist(), (cross_a - cross_b)[intersects].tolist()
    )
    spans = list(zip(a.tolist(), (b - a).tolist()))
    return [
        [math.floor(start + t * delta + Fraction(1, 2)) for start, delta in spans]
        for t in t_values
    ]


def _find_traversed_cells(
    a: np.ndarray, b: np.ndarray, cells: np.ndarray
) -> list[list[int]]:
    """Return the cells traversed from ``a`` to ``b``, in order. A cell excludes all corners but its south-west one."""
    cells, (dx, dy) = (
        cells[((cells >= np.minimum(a, b)) & (cells <= np.maximum(a, b))).all(axis=1)],
        b - a,
    )
    offsets = 2 * _cross_product(a, b, cells)
    cells = cells[(np.abs(offsets) < abs(dx) + abs(dy)) | (offsets == dx - dy)]
    return cells[np.argsort((cells - a) @ (b - a))].tolist()
