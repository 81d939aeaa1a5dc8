"""Row-level geometry properties. ``shape`` is the name of a column of type ``SHAPE_SCHEMA``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldledger.schemas import LOCAL_SRID


def single_ring_sql(shape: str) -> str:
    """Build SQL that returns the vertices of a single-ring shape (the common case), or null for any other shape."""
    rings = f"get({shape}.pieces, 0).rings"
    return f"IF(array_size({shape}.pieces) = 1 AND array_size({rings}) = 1, get({rings}, 0), NULL)"


def _vertices_sql(shape: str) -> str:
    all_vertices = (
        f"flatten(array_compact(flatten(array_compact({shape}.pieces.rings))))"
    )
    return f"coalesce({single_ring_sql(shape)}, {all_vertices}, array())"


def _is_finite_sql(shape: str) -> str:
    # Spark orders NaN above infinity, so one comparison rules out both.
    return f"forall({_vertices_sql(shape)}, v -> abs(v.x) < double('inf') AND abs(v.y) < double('inf')) IS TRUE"


def vertex_count(shape: str) -> Column:
    """Return the number of stored vertices, or null for a null shape."""
    return F.expr(f"IF({shape} IS NULL, NULL, bigint(size({_vertices_sql(shape)})))")


def has_vertices(shape: str, min_count: int = 1) -> Column:
    return F.expr(f"size({_vertices_sql(shape)}) >= {min_count}")


def first_vertex(shape: str) -> Column:
    return F.expr(f"get({_vertices_sql(shape)}, 0)")


def is_finite(shape: str) -> Column:
    """Check that no coordinate is null, infinite or NaN. Never null."""
    return F.expr(_is_finite_sql(shape))


def is_usable(shape: str) -> Column:
    """Check that the shape has the local SRID, at least one vertex and only finite coordinates. Never null."""
    return F.expr(
        f"{shape}.srid <=> {LOCAL_SRID} AND size({_vertices_sql(shape)}) > 0 AND {_is_finite_sql(shape)}"
    )


def is_usable_point(shape: str) -> Column:
    return F.expr(f"{shape}.type <=> 'Point'") & is_usable(shape)


def bbox_centre(shape: str, axis: str) -> Column:
    """Return the midpoint of the bounding box along ``x`` or ``y``."""
    coordinates = f"{_vertices_sql(shape)}.{axis}"
    return F.expr(f"(array_min({coordinates}) + array_max({coordinates})) / 2")


def area(shape: str) -> Column:
    """Compute the area of a valid shape as the area of its shells minus that of their holes."""
    # Using the ring's first vertex as the origin keeps the products small, which reduces rounding error.
    cross_product = "(ring[i].x - ring[0].x) * (v.y - ring[0].y) - (v.x - ring[0].x) * (ring[i].y - ring[0].y)"
    ring_area = f"abs({_array_sum_sql(f'transform(slice(ring, 2, size(ring)), (v, i) -> {cross_product})')}) / 2"
    polygon_area = _array_sum_sql(
        f"transform(piece.rings, (ring, r) -> IF(r = 0, 1, -1) * {ring_area})"
    )
    return F.expr(
        _array_sum_sql(
            f"transform({shape}.pieces, piece -> IF(piece.dim = 2, {polygon_area}, 0))"
        )
    )


def _array_sum_sql(numbers: str) -> str:
    return f"aggregate({numbers}, 0D, (total, term) -> total + term)"
