"""Brute-force planar geometry using exact fractions, as a reference implementation for the spatial jobs."""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import combinations, groupby, pairwise, product

import numpy as np

CELL_SIZE = 250


def pieces(geometry) -> list[tuple[int, list[list[tuple]]]]:
    """Convert a geometry to ``(dim, rings)`` pairs with tuple vertices. Null arrays are treated as empty."""
    return [
        (
            part["dim"],
            [
                [(v["x"], v["y"]) if v else (None, None) for v in ring or []]
                for ring in part["rings"] or []
            ],
        )
        for part in (geometry and geometry["pieces"]) or []
        if part
    ]


def vertices(geometry) -> list[tuple]:
    return [
        vertex for _, rings in pieces(geometry) for ring in rings for vertex in ring
    ]


def is_finite(geometry) -> bool:
    return all(
        value is not None and math.isfinite(value)
        for vertex in vertices(geometry)
        for value in vertex
    )


def is_usable(geometry) -> bool:
    return bool(
        geometry
        and geometry["srid"] == 2154
        and vertices(geometry)
        and is_finite(geometry)
    )


def ring_edges(rings) -> list[tuple]:
    return [edge for ring in rings for edge in pairwise(ring + ring[:1])]


def orientation(a, b, p) -> Fraction:
    ax, ay, bx, by, px, py = map(Fraction, (*a, *b, *p))
    return (bx - ax) * (py - ay) - (by - ay) * (px - ax)


def bounding_boxes_disjoint(a, b, c, d) -> bool:
    return any(
        max(a[i], b[i]) < min(c[i], d[i]) or max(c[i], d[i]) < min(a[i], b[i])
        for i in (0, 1)
    )


def is_on_segment(a, b, p) -> bool:
    return not bounding_boxes_disjoint(a, b, p, p) and orientation(a, b, p) == 0


def segments_cross(a, b, c, d) -> bool:
    return (
        not bounding_boxes_disjoint(a, b, c, d)
        and orientation(a, b, c) * orientation(a, b, d) < 0
        and orientation(c, d, a) * orientation(c, d, b) < 0
    )


def find_touching_endpoints(a, b, c, d) -> set:
    return {p for p in (c, d) if is_on_segment(a, b, p)} | {
        p for p in (a, b) if is_on_segment(c, d, p)
    }


def contains_point(edges, p) -> bool:
    return (
        sum(
            (a[1] > p[1]) != (b[1] > p[1])
            and (orientation(a, b, p) > 0) == (b[1] > a[1])
            for a, b in edges
        )
        % 2
        == 1
    )


def fault(geometry) -> str | None:
    """Return the reason a geometry is invalid, or None if it is valid. Compares all pairs of edges."""
    if not is_finite(geometry):
        return "bad_coordinate"
    deduplicated = [
        (dim, [[vertex for vertex, _ in groupby(ring)] for ring in rings])
        for dim, rings in pieces(geometry)
    ]
    polygons = [rings for dim, rings in deduplicated if dim == 2]
    if any(ring[:1] != ring[-1:] for rings in polygons for ring in rings):
        return "open_ring"
    if any(
        len(ring) < {1: 2, 2: 4}.get(dim, 0)
        for dim, rings in deduplicated
        for ring in rings
    ):
        return "too_few_points"
    for edges in (list(pairwise(ring)) for rings in polygons for ring in rings):
        for (i, edge_a), (j, edge_b) in combinations(enumerate(edges), 2):
            shared_vertices = (
                {edge_a[1]}
                if j == i + 1
                else {edge_a[0]} if j - i == len(edges) - 1 else set()
            )
            if not bounding_boxes_disjoint(*edge_a, *edge_b) and (
                segments_cross(*edge_a, *edge_b)
                or find_touching_endpoints(*edge_a, *edge_b) - shared_vertices
            ):
                return "self_crossing"
    for edge_a, edge_b in (
        pair for rings in polygons for pair in combinations(rings, 2)
    ):
        if any(
            segments_cross(*e, *f)
            for e, f in product(pairwise(edge_a), pairwise(edge_b))
        ):
            return "rings_cross"
    for shell, vertex in (
        (list(pairwise(r[0])), vertex)
        for r in polygons
        for hole in r[1:]
        for vertex in hole
    ):
        if not any(
            is_on_segment(*edge, vertex) for edge in shell
        ) and not contains_point(shell, vertex):
            return "hole_outside"
    return None


def even_odd_area(geometry) -> float:
    """Compute the area under the even-odd rule by summing horizontal slabs within which no edges cross."""
    total = Fraction(0)
    for rings in (rings for dim, rings in pieces(geometry) if dim == 2):
        edges = [
            (tuple(map(Fraction, a)), tuple(map(Fraction, b)))
            for a, b in ring_edges(rings)
        ]
        slab_bounds = {a[1] for a, _ in edges}
        for (a, b), (c, d) in combinations(edges, 2):
            if segments_cross(a, b, c, d):
                slab_bounds.add(
                    c[1]
                    + (d[1] - c[1])
                    * orientation(a, b, c)
                    / (orientation(a, b, c) - orientation(a, b, d))
                )
        for low, high in pairwise(sorted(slab_bounds)):
            y = (low + high) / 2
            xs = sorted(
                a[0] + (y - a[1]) * (b[0] - a[0]) / (b[1] - a[1])
                for a, b in edges
                if (a[1] > y) != (b[1] > y)
            )
            total += (high - low) * (sum(xs[1::2]) - sum(xs[::2]))
    return float(total)


class Footprint:
    """The set of points covered by a geometry: its segments and polygon interiors."""

    def __init__(self, geometry):
        self.polygons = [
            ring_edges(rings) for dim, rings in pieces(geometry) if dim == 2
        ]
        self.vertices = vertices(geometry)
        line_segments = [
            edge
            for dim, rings in pieces(geometry)
            if dim == 1
            for ring in rings
            for edge in pairwise(ring)
        ]
        self.segments = [
            *line_segments,
            *(e for edges in self.polygons for e in edges),
            *((v, v) for v in self.vertices),
        ]
        xs, ys = zip(*self.vertices)
        self.box = (min(xs), min(ys)), (max(xs), max(ys))
        self._ends = np.array(self.segments)

    def holds(self, point) -> bool:
        return not bounding_boxes_disjoint(*self.box, point, point) and any(
            contains_point(edges, point) for edges in self.polygons
        )

    def touches(self, other: Footprint) -> bool:
        if bounding_boxes_disjoint(*self.box, *other.box):
            return False
        candidate_pairs = product(
            self._segments_near(other.box), other._segments_near(self.box)
        )
        return (
            any(
                segments_cross(*e, *f) or find_touching_endpoints(*e, *f)
                for e, f in candidate_pairs
                if not bounding_boxes_disjoint(*e, *f)
            )
            or any(map(other.holds, self.vertices))
            or any(map(self.holds, other.vertices))
        )

    def _segments_near(self, bbox) -> list:
        overlaps_bbox = (
            (self._ends.max(axis=1) >= bbox[0]) & (self._ends.min(axis=1) <= bbox[1])
        ).all(axis=1)
        return [self.segments[i] for i in np.flatnonzero(overlaps_bbox)]

    def distance(self, point) -> float:
        direction = self._ends[:, 1] - self._ends[:, 0]
        to_point = point - self._ends[:, 0]
        t = np.clip(
            (direction * to_point).sum(axis=1)
            / np.maximum((direction * direction).sum(axis=1), 1e-300),
            0,
            1,
        )
        return (
            0.0
            if self.holds(point)
            else float(np.linalg.norm(to_point - t[:, None] * direction, axis=1).min())
        )

    def covered(self, cells: np.ndarray) -> np.ndarray:
        """Return the row indices of the ``(ix, iy)`` cells that intersect the geometry."""
        (west, south), (east, north) = np.floor(np.array(self.box) / CELL_SIZE)
        indices = np.flatnonzero((cells[:, 1] >= south) & (cells[:, 1] <= north))
        indices = indices[(cells[indices, 0] >= west) & (cells[indices, 0] <= east)]
        x, y = ((cells[indices] + 0.5) * CELL_SIZE).T
        intersects = np.zeros(len(indices), dtype=bool)
        for edges in self.polygons:
            inside = np.zeros(len(indices), dtype=bool)
            for (ax, ay), (bx, by) in edges:
                inside ^= ((ay > y) != (by > y)) & (
                    ((bx - ax) * (y - ay) > (by - ay) * (x - ax)) == (by > ay)
                )
            intersects |= inside
        for a, b in self.segments:
            dx, dy = b[0] - a[0], b[1] - a[1]
            is_candidate = abs(
                dx * (y - a[1]) - dy * (x - a[0])
            ) <= CELL_SIZE * math.hypot(dx, dy)
            is_candidate &= (abs(x - a[0] - dx / 2) <= abs(dx) / 2 + CELL_SIZE) & (
                abs(y - a[1] - dy / 2) <= abs(dy) / 2 + CELL_SIZE
            )
            for position in np.flatnonzero(is_candidate & ~intersects):
                intersects[position] = _segment_intersects_cell(
                    a, b, cells[indices[position]]
                )
        return indices[intersects]


def _segment_intersects_cell(a, b, cell) -> bool:
    """Check for intersection at the segment's endpoints, its cell boundary crossings and the midpoints between them."""
    a, b = [*map(Fraction, a)], [*map(Fraction, b)]
    lower_bounds = [CELL_SIZE * int(index) for index in cell]
    t_values = {
        (low + offset - a[i]) / (b[i] - a[i])
        for i, low in enumerate(lower_bounds)
        if a[i] != b[i]
        for offset in (0, CELL_SIZE)
    }
    t_values = sorted({Fraction(0), Fraction(1), *(t for t in t_values if 0 < t < 1)})
    t_values += [(t0 + t1) / 2 for t0, t1 in pairwise(t_values)]
    return any(
        all(
            low <= a[i] + t * (b[i] - a[i]) < low + CELL_SIZE
            for i, low in enumerate(lower_bounds)
        )
        for t in t_values
    )


def to_lambert_93(longitude: float, latitude: float) -> tuple[float, float]:
    """Project longitude and latitude to Lambert-93 using the constants published by the French mapping agency."""
    eccentricity = 0.08181919104281579
    cone_constant = 0.725607765053269
    scale = 11754255.426096
    apex_northing = 12655612.049876
    sin_latitude = math.sin(math.radians(latitude))
    radius = scale * math.exp(
        -cone_constant
        * (
            math.atanh(sin_latitude)
            - eccentricity * math.atanh(eccentricity * sin_latitude)
        )
    )
    angle = cone_constant * math.radians(longitude - 3)
    return 700000 + radius * math.sin(angle), apex_northing - radius * math.cos(angle)
