"""Deduplicate shapes and explode them into rings, segments and the grid cells they intersect."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldledger.functions.keys import geometry_hash_key
from fieldledger.functions.planar import vertex_to_columns
from fieldledger.functions.shapes import has_vertices, vertex_count
from fieldledger.operators.joins import attach, get_max_broadcast_vertices, is_small
from fieldledger.operators.updates import transform_subset
from fieldledger.sources.scratch import materialize

_MAX_GRID_INDEX = 2**62

# A shape that meets both the vertex and row count thresholds is cheaper to broadcast than to shuffle.
_COMMON_SHAPE_MIN_VERTICES = 16
_COMMON_SHAPE_MIN_ROWS = 32


class Extent(NamedTuple):
    """Inclusive column and row bounds of a grid. No cells are generated outside them."""

    first_ix: int = -_MAX_GRID_INDEX
    last_ix: int = _MAX_GRID_INDEX
    first_iy: int = -_MAX_GRID_INDEX
    last_iy: int = _MAX_GRID_INDEX

    @classmethod
    def of(cls, cells: DataFrame) -> Extent:
        """Return the smallest extent containing the cells ``(ix, iy)``."""
        return cls(
            *(
                bound or 0
                for bound in cells.selectExpr(
                    "min(ix)", "max(ix)", "min(iy)", "max(iy)"
                ).first()
            )
        )


def with_shape_key(df: DataFrame, shape_col: str) -> DataFrame:
    return df.withColumn("shape_key", geometry_hash_key(shape_col))


def deduplicate_shapes(df: DataFrame, shape_col: str, *aggregates: Column) -> DataFrame:
    """Return one ``(shape_key, shape)`` row per distinct shape, so that shared shapes are processed once."""
    return (
        with_shape_key(df, shape_col)
        .groupBy("shape_key")
        .agg(F.any_value(shape_col).alias("shape"), *aggregates)
    )


def find_common_shapes(shapes: DataFrame) -> DataFrame | None:
    """Return the most frequent large shapes that fit within the broadcast limit, or None if there are none.

    ``shapes`` is the output of ``deduplicate_shapes`` with an ``n_rows`` count.
    """
    candidates = shapes.where(F.col("n_rows") >= _COMMON_SHAPE_MIN_ROWS).where(
        has_vertices("shape", _COMMON_SHAPE_MIN_VERTICES)
    )
    frequency_bucket = F.floor(F.log2("n_rows"))
    max_vertices = get_max_broadcast_vertices(shapes)
    bucket_sizes = sorted(
        candidates.groupBy(frequency_bucket)
        .agg(F.sum(vertex_count("shape")))
        .collect(),
        reverse=True,
    )
    selected_buckets = [
        bucket
        for (bucket, _), total in zip(
            bucket_sizes, accumulate(size for _, size in bucket_sizes)
        )
        if total <= max_vertices
    ]
    return (
        materialize(
            candidates.where(frequency_bucket >= selected_buckets[-1]).select(
                "shape_key", "shape"
            )
        )
        if selected_buckets
        else None
    )


def transform_with_shape_keys(
    df: DataFrame,
    shape_col: str,
    common_shapes: DataFrame | None,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` with the shapes from ``find_common_shapes`` temporarily replaced by their keys.

    ``transform`` must not depend on the values in the shape column.
    """
    if common_shapes is None:
        return transform(df)
    shape_lookup = F.broadcast(common_shapes.toDF("_aside_key", "_aside"))
    join_key = F.when(
        has_vertices(shape_col, _COMMON_SHAPE_MIN_VERTICES),
        geometry_hash_key(shape_col),
    )
    keyed = df.join(
        shape_lookup.drop("_aside"), join_key == F.col("_aside_key"), "left"
    )
    transformed = transform(
        keyed.withColumn(shape_col, F.when(F.isnull("_aside_key"), F.col(shape_col)))
    )
    restored = transformed.join(shape_lookup, "_aside_key", "left").withColumn(
        shape_col, F.coalesce(shape_col, "_aside")
    )
    return restored.drop("_aside_key", "_aside")


def join_by_shape_key(
    df: DataFrame,
    shape_col: str,
    results: DataFrame,
    condition: Column,
    spread_by: str = "fid",
) -> DataFrame:
    """Join ``results`` on ``shape_key`` to the rows matching ``condition``. Other rows are not shuffled."""

    def join_results(subset: DataFrame) -> DataFrame:
        keyed = subset.withColumn(
            "shape_key", F.when(condition, geometry_hash_key(shape_col))
        )
        return attach(keyed, results, "shape_key", spread_by=spread_by).drop(
            "shape_key"
        )

    return (
        join_results(df)
        if is_small(results)
        else transform_subset(df, condition, join_results)
    )


def pieces(df: DataFrame, shape_col: str, keep_columns: Sequence[str]) -> DataFrame:
    """Explode shapes into one row per ``piece``, with a zero-based ``piece_no`` and ``keep_columns``."""
    return df.selectExpr(
        *keep_columns, f"posexplode({shape_col}.pieces) AS (piece_no, piece)"
    )


def rings(pieces_df: DataFrame) -> DataFrame:
    """Explode pieces into one row per ``ring``, with a zero-based ``ring_no`` and the piece's ``dim``."""
    return pieces_df.selectExpr(
        "*", "piece.dim AS dim", "posexplode(piece.rings) AS (ring_no, ring)"
    ).drop("piece")


def segments(rings_df: DataFrame) -> DataFrame:
    """Explode rings into one row per segment from ``a`` to ``b``, numbered by ``edge_no``.

    Open polygon rings are closed. A single point becomes a zero-length segment.
    """
    next_vertices = """CASE dim
        WHEN 2 THEN concat(slice(ring, 2, size(ring)), slice(ring, 1, 1))
        WHEN 1 THEN concat(slice(ring, 2, size(ring)), slice(ring, -1, 1))
        ELSE ring END"""
    return (
        rings_df.selectExpr(
            "*", f"posexplode(arrays_zip(ring, {next_vertices})) AS (edge_no, ends)"
        )
        .selectExpr(
            "*",
            *vertex_to_columns("ends.ring", "a"),
            *vertex_to_columns("ends.`1`", "b"),
        )
        .where("edge_no = 0 OR a_x != b_x OR a_y != b_y OR (dim IN (1, 2)) IS NOT TRUE")
        .drop("ring", "ends")
    )


def x_at_y_sql(y: str, origin: str = "0") -> str:
    """Return SQL that interpolates a segment's x at ``y``, relative to ``origin`` and clamped to its endpoints.

    Expects the columns added by ``explode_grid_rows``.
    """
    low_x = f"(low_x - {origin})"
    high_x = f"(high_x - {origin})"
    interpolated_x = f"{low_x} + ({y} - low_y) * (high_x - low_x) / (high_y - low_y)"
    return f"CASE WHEN {y} <= low_y THEN {low_x} WHEN {y} >= high_y THEN {high_x} ELSE {interpolated_x} END"


def explode_grid_rows(
    segments_df: DataFrame, cell_size: str, extent: Extent = Extent()
) -> DataFrame:
    """Explode each segment over the grid rows ``iy`` it spans, adding its ``low`` and ``high`` endpoints.

    ``cell_size`` is a SQL expression of type double for the side length of a cell.
    """
    first_iy = f"greatest(floor(low_y / {cell_size}), {extent.first_iy}L)"
    last_iy = f"least(floor(high_y / {cell_size}), {extent.last_iy}L)"
    oriented_segments = segments_df.selectExpr(
        "*",
        "IF(a_y <= b_y, a_x, b_x) AS low_x",
        "least(a_y, b_y) AS low_y",
        "IF(a_y <= b_y, b_x, a_x) AS high_x",
        "greatest(a_y, b_y) AS high_y",
    )
    return oriented_segments.selectExpr(
        "*", f"{explode_range_sql(first_iy, last_iy)} AS iy"
    )


def compute_cell_spans(
    segments_df: DataFrame,
    cell_size: str,
    extent: Extent = Extent(),
    margin: float = 0.0,
) -> DataFrame:
    """Return the span of cells ``first_ix`` to ``last_ix`` that each segment intersects in each grid row ``iy``.

    Cells are half-open and include only their west and south borders. ``margin``, a fraction of a cell,
    pads the spans so that candidate joins don't miss a match due to rounding.
    """
    bottom = f"iy * {cell_size}"
    top = f"(iy + 1) * {cell_size}"
    # Measuring from a nearby cell border keeps enough precision to tell on which side a segment passes a corner.
    origin_ix = f"rint(low_x / {cell_size})"
    entry_x, exit_x = (
        f"{x_at_y_sql(y, f'{origin_ix} * {cell_size}')} / {cell_size}"
        for y in (bottom, top)
    )
    row_crossings = explode_grid_rows(segments_df, cell_size, extent).selectExpr(
        "*", f"{entry_x} AS enters", f"{exit_x} AS leaves"
    )
    first_ix = f"floor({origin_ix} + floor(least(enters, leaves) - {margin!r}D))"
    # The top border is exclusive, so an exit point on it is not part of this grid row.
    last_ix = f"""floor(IF({top} <= high_y AND leaves > enters,
        {origin_ix} + ceil(leaves + {margin!r}D) - 1, {origin_ix} + floor(greatest(enters, leaves) + {margin!r}D)))"""
    return clip_spans(row_crossings, first_ix, last_ix, extent).select(
        *segments_df.columns, "iy", "first_ix", "last_ix"
    )


def clip_spans(df: DataFrame, first_ix: str, last_ix: str, extent: Extent) -> DataFrame:
    """Add ``first_ix`` and ``last_ix``, clipped to the extent. Spans outside it have ``last_ix < first_ix``."""
    return df.selectExpr(
        "*",
        f"greatest({first_ix}, {extent.first_ix}L) AS first_ix",
        f"least({last_ix}, {extent.last_ix}L) AS last_ix",
    )


def explode_nearby_cells(
    segments_df: DataFrame, cell_size: str, extent: Extent = Extent()
) -> DataFrame:
    """Explode each segment over the cells ``(ix, iy)`` along it. Intersecting segments always share a cell."""
    spans = compute_cell_spans(segments_df, cell_size, extent, margin=1e-4)
    return spans.selectExpr(
        "*", f"{explode_range_sql('first_ix', 'last_ix')} AS ix"
    ).drop("first_ix", "last_ix")


def explode_range_sql(first: str, last: str) -> str:
    """Return SQL that generates one row per integer from ``first`` to ``last`` inclusive, or none for an empty range."""
    return f"explode(IF({first} <= {last}, sequence({first}, {last}), NULL))"
