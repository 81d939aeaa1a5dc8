"""Detect invalid geometries.

Ring-level faults are checked row by row. Intersections are found by self-joining a polygon's edges on a
grid whose cell size is close to the edge length, so each edge is compared only with nearby edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldledger.functions import planar
from fieldledger.functions.shapes import is_finite, single_ring_sql, vertex_count
from fieldledger.functions.text import first_matching_case
from fieldledger.operators.spatial.segments import (
    join_by_shape_key,
    deduplicate_shapes,
    explode_range_sql,
    explode_grid_rows,
    explode_nearby_cells,
    pieces,
    rings,
    segments,
)
from fieldledger.operators.updates import append_rows
from fieldledger.sources.scratch import materialize

# Faults in priority order. Only the first that applies to a shape is reported.
FAULTS = (
    "bad_coordinate",
    "open_ring",
    "too_few_points",
    "self_crossing",
    "rings_cross",
    "hole_outside",
)

_POLYGON_KEY = ["shape_key", "piece_no"]
# Up to this many edges, comparing all pairs in a ring is cheaper than a grid join.
_FEW_EDGES = 48


def audit_geometries(df: DataFrame, shape: str = "geom_local") -> DataFrame:
    """Return the validity, highest-priority fault and vertex count for each ``fid`` with a non-null shape."""
    faults = materialize(
        find_faults(find_suspect_shapes(df, shape)).select("shape_key", "reason")
    )
    joined = join_shape_findings(
        df.select("fid", shape).where(F.isnotnull(shape)), shape, faults
    )
    return joined.select(
        "fid",
        F.isnull("reason").alias("is_valid"),
        "reason",
        vertex_count(shape).alias("n_vertices"),
    )


def find_suspect_shapes(df: DataFrame, shape: str) -> DataFrame:
    """Return the distinct shapes that may be invalid, skipping trivially valid points and lines (most shapes)."""
    return materialize(deduplicate_shapes(df.where(is_suspect(shape)), shape))


def join_shape_findings(
    df: DataFrame, shape: str, findings: DataFrame, spread_by: str = "fid"
) -> DataFrame:
    """Add ``findings`` to each row whose shape is one of those selected by ``find_suspect_shapes``."""
    return join_by_shape_key(df, shape, findings, is_suspect(shape), spread_by)


def find_faults(shapes: DataFrame) -> DataFrame:
    """Validate ``(shape_key, shape)`` rows and return the invalid ones as ``(shape_key, reason, contacts)``.

    ``contacts`` lists the edge pairs ``ab`` and ``cd`` within a polygon that intersect, other than
    adjacent edges that share only their common vertex.
    """
    polygons = materialize(_extract_polygon_rings(shapes))
    ring_faults = shapes.select(
        "shape_key", _detect_ring_fault("shape").alias("fault")
    ).where("fault IS NOT NULL")
    faults = append_rows(
        ring_faults,
        _find_edge_intersections(polygons),
        _find_holes_outside_shell(polygons),
    )
    first_fault = F.min_by(
        "fault", F.array_position(F.lit(list(FAULTS)), F.col("fault"))
    )
    per_shape = faults.groupBy("shape_key").agg(
        first_fault.alias("reason"), F.collect_set("contact").alias("contacts")
    )
    return per_shape.where("reason IS NOT NULL")


def _deduplicate_vertices_sql(ring: str) -> str:
    return f"filter(coalesce({ring}, array()), (v, i) -> i = 0 OR v.x != {ring}[i - 1].x OR v.y != {ring}[i - 1].y)"


def _detect_ring_fault(shape: str) -> Column:
    def any_ring_sql(condition: str) -> str:
        return f"exists({shape}.pieces, piece -> piece.dim IN (1, 2) AND exists(piece.rings, ring -> {condition}))"

    return first_matching_case(
        {
            "bad_coordinate": ~is_finite(shape),
            "open_ring": any_ring_sql(
                "piece.dim = 2 AND get(ring, 0) != try_element_at(ring, -1)"
            ),
            "too_few_points": any_ring_sql(
                f"size({_deduplicate_vertices_sql('ring')}) < IF(piece.dim = 1, 2, 4)"
            ),
        }
    )


def is_suspect(shape: str) -> Column:
    is_valid_line = f"(get({single_ring_sql(shape)}, 0) != get({single_ring_sql(shape)}, 1)) IS TRUE"
    dims = f"{shape}.pieces.dim"
    return F.expr(
        f"array_contains({dims}, 2) OR array_contains({dims}, 1) AND NOT {is_valid_line}"
    ) | ~is_finite(shape)


def _extract_polygon_rings(shapes: DataFrame) -> DataFrame:
    """Extract and close the rings of finite polygons, drop consecutive duplicate vertices and add grid ``cell`` size."""
    lengths = "transform(slice(path, 2, size(path)), (v, i) -> greatest(abs(v.x - path[i].x), abs(v.y - path[i].y)))"
    mean_edge_length = (
        f"aggregate({lengths}, 0D, (total, step) -> total + step) / size(path)"
    )
    # A power-of-two size makes cell boundaries exact in floating point; the lower bound keeps cell indices small.
    min_cell_size = "greatest(abs(path[0].x), abs(path[0].y), 1e-200D) * 1e-9D"
    polygons = (
        pieces(shapes.where(is_finite("shape")), "shape", ["shape_key"])
        .where("piece.dim = 2")
        .selectExpr("*", "flatten(array_compact(piece.rings)) AS path")
        .where("size(path) > 0")
        .selectExpr(
            *_POLYGON_KEY,
            "piece",
            "size(piece.rings) > 1 AS has_holes",
            f"pow(2, least(ceil(log2(greatest(2 * {mean_edge_length}, {min_cell_size}))), 1000)) AS cell",
        )
    )
    closed_rings = (
        rings(polygons)
        .where("size(ring) > 0")
        .withColumn("ring", F.expr("array_append(ring, ring[0])"))
    )
    return closed_rings.withColumn("ring", F.expr(_deduplicate_vertices_sql("ring")))


def _ends(points: str) -> list[str]:
    return [f"{point}_{axis}" for point in points for axis in "xy"]


def _pair_edges_by_ring(polygons: DataFrame) -> DataFrame:
    """Pair each edge ``ab`` with every later edge ``cd`` in the same ring, without a shuffle."""
    edges = segments(polygons.withColumn("path", F.col("ring")))
    pairs = edges.selectExpr(
        "*", f"{explode_range_sql('edge_no + 1', 'n_edges - 1')} AS other_edge"
    )
    coords = [
        *planar.vertex_to_columns("path[other_edge]", "c"),
        *planar.vertex_to_columns("path[other_edge + 1]", "d"),
    ]
    # A generator stops Spark from repeating these array lookups in every downstream filter that uses an endpoint.
    other_endpoints = f"inline(array(struct({', '.join(coords)})))"
    return pairs.selectExpr(
        "*", "ring_no AS other_ring", "n_edges AS other_n_edges", other_endpoints
    )


def _pair_edges_by_cell(polygons: DataFrame) -> DataFrame:
    """Self-join each polygon's edges to find the pairs ``ab`` and ``cd`` that share a grid cell."""
    edges = explode_nearby_cells(segments(polygons), "cell")
    join_keys = [*_POLYGON_KEY, "ix", "iy"]
    left = edges.select(*join_keys, "ring_no", "edge_no", "n_edges", *_ends("ab"))
    right = left.toDF(
        *join_keys, "other_ring", "other_edge", "other_n_edges", *_ends("cd")
    )
    return left.join(right.hint("merge"), join_keys).drop("ix", "iy")


def _find_edge_intersections(polygons: DataFrame) -> DataFrame:
    with_edge_counts = polygons.selectExpr("*", "size(ring) - 1 AS n_edges")
    is_small = F.expr(f"NOT has_holes AND n_edges <= {_FEW_EDGES}")
    grid_pairs = _pair_edges_by_cell(with_edge_counts.where(~is_small))

    same_ring = "ring_no = other_ring"
    are_adjacent = f"{same_ring} AND other_edge - edge_no IN (1, greatest(n_edges, other_n_edges) - 1)"
    # Adjacent edges always share a vertex, and overlap only if they are collinear with opposite directions.
    intersects = f"IF({are_adjacent}, {planar.are_collinear_opposite(*'abcd')}, {planar.segments_intersect(*'abcd')})"
    crosses = planar.segments_cross(*"abcd")
    return (
        grid_pairs.union(
            _pair_edges_by_ring(with_edge_counts.where(is_small)).select(
                *grid_pairs.columns
            )
        )
        .where(
            f"(ring_no < other_ring OR {same_ring} AND edge_no < other_edge) AND {intersects}"
        )
        .selectExpr(
            "shape_key",
            f"CASE WHEN {same_ring} THEN 'self_crossing' WHEN {crosses} THEN 'rings_cross' END AS fault",
            f"struct(piece_no, {', '.join(_ends('abcd'))}) AS contact",
        )
    )


def _find_holes_outside_shell(polygons: DataFrame) -> DataFrame:
    with_holes = polygons.where("has_holes")
    hole_vertices = (
        with_holes.where("ring_no > 0")
        .selectExpr(
            *_POLYGON_KEY, "cell", "ring_no", "posexplode(ring) AS (vertex_no, p)"
        )
        .selectExpr(
            *_POLYGON_KEY,
            "floor(p.y / cell) AS iy",
            "ring_no",
            "vertex_no",
            *planar.vertex_to_columns("p", "p"),
        )
    )
    shell = explode_grid_rows(segments(with_holes.where("ring_no = 0")), "cell").select(
        *_POLYGON_KEY, "iy", *_ends("ab")
    )
    is_covered = f"count_if({planar.crosses_ray(*'abp')}) % 2 = 1 OR count_if({planar.on_segment(*'abp')}) > 0"
    return (
        hole_vertices.join(shell.hint("merge"), [*_POLYGON_KEY, "iy"], "left")
        .groupBy(*_POLYGON_KEY, "iy", "ring_no", "vertex_no")
        .agg(F.expr(f"{is_covered} AS covered"))
        .where("NOT covered")
        .selectExpr("shape_key", "'hole_outside' AS fault")
    )
