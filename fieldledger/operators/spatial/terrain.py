"""Altitude lookups on a grid of terrain cells ``(ix, iy, altitude)``.

Shapes are rasterised into runs of cells per grid row, and the terrain is packed into strips of cells stored
as arrays. A large polygon then produces one joined row per strip it covers rather than one per cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldledger.functions.shapes import (
    first_vertex,
    has_vertices,
    is_usable,
    is_usable_point,
)
from fieldledger.operators.joins import look_up
from fieldledger.operators.spatial.segments import (
    Extent,
    join_by_shape_key,
    compute_cell_spans,
    clip_spans,
    deduplicate_shapes,
    explode_range_sql,
    explode_grid_rows,
    pieces,
    rings,
    segments,
    x_at_y_sql,
)
from fieldledger.operators.updates import update_where
from fieldledger.sources.folders import run_concurrently
from fieldledger.sources.scratch import materialize

CELL_METRES = 250.0
_CELL_SIZE_SQL = f"{CELL_METRES!r}D"
_STRIP_BITS = 5
_STRIP_CELLS = 1 << _STRIP_BITS


class Terrain:
    """Terrain grid packed into strips ``(iy, strip)``, each with an ``altitudes`` array and a ``known`` bitmask."""

    def __init__(self, cells: DataFrame):
        indexed_cells = cells.where("altitude IS NOT NULL").selectExpr(
            "iy", *_strip_and_offset_sql("ix"), "altitude"
        )
        altitudes_sql = ", ".join(
            f"max(IF(place = {offset}, altitude, NULL))"
            for offset in range(_STRIP_CELLS)
        )
        strips = indexed_cells.groupBy("iy", "strip").agg(
            F.expr(f"array({altitudes_sql}) AS altitudes"),
            F.expr("bit_or(shiftleft(1L, place)) AS known"),
        )
        self._strips, self._extent = run_concurrently(
            cells.sparkSession, lambda: materialize(strips), lambda: Extent.of(cells)
        )

    def ranges(self, df: DataFrame, shape_col: str, key: str) -> DataFrame:
        """Return the ``lowest`` and ``highest`` known altitude per key, omitting shapes outside the terrain.

        A shape covers its vertices, its segments, and its polygon interiors under the even-odd rule.
        """
        return (
            self._covered_strips(df, shape_col, key)
            .groupBy(key)
            .agg(*_altitude_range_aggregates())
        )

    def profiles(self, df: DataFrame, shape_col: str, key: str) -> DataFrame:
        """Return the same as ``ranges`` plus ``n_cells``, the number of covered cells with a known altitude."""
        coverage_mask = F.expr(
            "known & shiftleft(shiftleft(1L, n_covered) - 1, n_skipped)"
        )
        runs_by_strip = self._covered_strips(df, shape_col, key).groupBy(
            key, "iy", "strip"
        )
        strip_stats = runs_by_strip.agg(
            F.bit_count(F.bit_or(coverage_mask)).alias("n_cells"),
            *_altitude_range_aggregates(),
        )
        return strip_stats.groupBy(key).agg(
            F.sum("n_cells").alias("n_cells"), *_altitude_range_aggregates()
        )

    def at_first_vertex(self, sightings: DataFrame) -> DataFrame:
        """Add ``terrain_altitude``, the altitude of the cell containing each usable shape's first vertex."""
        with_vertex = sightings.withColumn(
            "vertex", F.when(is_usable("geom_local"), first_vertex("geom_local"))
        )
        iy, ix = (f"floor(vertex.{axis} / {_CELL_SIZE_SQL})" for axis in "yx")
        joined = look_up(
            with_vertex.selectExpr("*", f"{iy} AS iy", *_strip_and_offset_sql(ix)),
            self._strips,
            ["iy", "strip"],
        )
        return joined.selectExpr(
            *sightings.columns, "altitudes[place] AS terrain_altitude"
        )

    def _covered_strips(self, df: DataFrame, shape_col: str, key: str) -> DataFrame:
        """Return one row per run of covered cells and strip, with the run's offset, length and altitude range."""
        edges = segments(
            rings(pieces(df.where(is_usable(shape_col)), shape_col, [key]))
        )
        columns = [key, "iy", "first_ix", "last_ix"]
        boundary_spans = compute_cell_spans(edges, _CELL_SIZE_SQL, self._extent)
        interior_spans = _compute_interior_spans(edges, key, self._extent)
        spans = boundary_spans.select(*columns).union(interior_spans.select(*columns))

        strip_sql = explode_range_sql(
            f"shiftright(first_ix, {_STRIP_BITS})",
            f"shiftright(last_ix, {_STRIP_BITS})",
        )
        start = f"strip * {_STRIP_CELLS}"
        end = f"(strip + 1) * {_STRIP_CELLS}"
        runs = spans.selectExpr("*", f"{strip_sql} AS strip").selectExpr(
            key,
            "iy",
            "strip",
            f"int(greatest(first_ix - {start}, 0)) AS n_skipped",
            f"int(greatest(least(last_ix + 1, {end}) - greatest(first_ix, {start}), 0)) AS n_covered",
        )
        covered_altitudes = "slice(altitudes, n_skipped + 1, n_covered)"
        return look_up(
            runs, self._strips, ["iy", "strip"], "inner", spread_by=key
        ).selectExpr(
            "*",
            f"array_min({covered_altitudes}) AS lowest",
            f"array_max({covered_altitudes}) AS highest",
        )


def compute_site_altitude_ranges(
    dataset_sites: DataFrame, cells: DataFrame
) -> DataFrame:
    """Return every dataset-site link with its area's altitude range and number of cells with a known altitude."""
    profiles = Terrain(cells).profiles(dataset_sites, "geom", "id_cor_dataset_site")
    return dataset_sites.join(profiles, "id_cor_dataset_site", "left").selectExpr(
        "id_cor_dataset_site",
        "id_area",
        "coalesce(n_cells, 0) AS n_cells",
        "lowest AS altitude_min",
        "highest AS altitude_max",
    )


def fill_point_altitude(
    sightings: DataFrame, eligible: Column | bool = True
) -> DataFrame:
    """Fill a point's null ``altitude_max`` from ``altitude_min``, since a point has a single altitude."""
    needs_max = F.expr("geom_local.type = 'Point' AND altitude_max IS NULL") & eligible
    return update_where(sightings, needs_max, {"altitude_max": F.col("altitude_min")})


def fill_altitudes(
    sightings: DataFrame, cells: DataFrame, eligible: Column | bool = True
) -> DataFrame:
    """Fill missing altitude bounds in eligible rows from the terrain, preserving user-entered values.

    Most rows are single points, which use a direct cell lookup. Only rows with a multi-vertex shape
    are joined to a table of ranges, which is computed once per distinct shape.
    """
    shapes = deduplicate_shapes(sightings.where(needs_range() & eligible), "geom_local")
    terrain, shapes = run_concurrently(
        sightings.sparkSession, lambda: Terrain(cells), lambda: materialize(shapes)
    )
    return fill_from_terrain(sightings, terrain, shapes, eligible)


def needs_range() -> Column:
    """Return a predicate for sightings with a missing altitude bound and a multi-vertex shape."""
    return F.expr("altitude_min IS NULL OR altitude_max IS NULL") & has_vertices(
        "geom_local", 2
    )


def fill_from_terrain(
    sightings: DataFrame,
    terrain: Terrain,
    shapes: DataFrame,
    eligible: Column | bool = True,
) -> DataFrame:
    """Fill altitudes as in ``fill_altitudes``, using a precomputed ``terrain`` and ``shapes``.

    ``shapes`` is the output of ``deduplicate_shapes`` for the eligible rows matching ``needs_range``.
    """
    sightings = fill_point_altitude(sightings, eligible)
    ranges = materialize(terrain.ranges(shapes, "shape", "shape_key"))
    with_terrain = terrain.at_first_vertex(
        join_by_shape_key(sightings, "geom_local", ranges, needs_range() & eligible)
    )
    updates = {
        "altitude_min": F.coalesce("altitude_min", "lowest", "terrain_altitude"),
        "altitude_max": F.coalesce("altitude_max", "highest", "terrain_altitude"),
    }
    return update_where(with_terrain, F.lit(eligible), updates).selectExpr(
        *sightings.columns
    )


def find_altitude_mismatches(
    sightings: DataFrame, cells: DataFrame, tolerance: int = 100
) -> DataFrame:
    """Return point sightings whose entered altitude differs from the terrain by more than ``tolerance`` metres."""
    with_altitude = sightings.where(
        "altitude_min IS NOT NULL OR altitude_max IS NOT NULL"
    )
    points = Terrain(cells).at_first_vertex(
        with_altitude.where(is_usable_point("geom_local"))
    )
    deviation_sql = "greatest(abs(bigint(altitude_min) - terrain_altitude), abs(bigint(altitude_max) - terrain_altitude))"
    deviations = points.selectExpr(
        "fid",
        "altitude_min",
        "altitude_max",
        "terrain_altitude",
        f"{deviation_sql} AS gap",
    )
    return deviations.where(F.col("gap") > tolerance)


def _strip_and_offset_sql(ix: str) -> list[str]:
    return [
        f"shiftright({ix}, {_STRIP_BITS}) AS strip",
        f"int({ix} & {_STRIP_CELLS - 1}) AS place",
    ]


def _altitude_range_aggregates() -> list[Column]:
    return [F.min("lowest").alias("lowest"), F.max("highest").alias("highest")]


def _compute_interior_spans(edges: DataFrame, key: str, extent: Extent) -> DataFrame:
    """Return the runs of cells whose centres are inside a polygon. All other covered cells are on its boundary."""
    scanline_y = f"(iy + 0.5D) * {_CELL_SIZE_SQL}"
    crossings = (
        explode_grid_rows(edges.where("dim = 2"), _CELL_SIZE_SQL, extent)
        .where(f"low_y <= {scanline_y} AND {scanline_y} < high_y")
        .groupBy(key, "piece_no", "iy")
        .agg(
            F.expr(
                f"sort_array(collect_list({x_at_y_sql(scanline_y)} / {_CELL_SIZE_SQL} - 0.5D)) AS crossings"
            )
        )
    )
    span_starts = crossings.selectExpr(
        "*", "posexplode(crossings) AS (position, enters)"
    ).where("position % 2 = 0")
    return clip_spans(
        span_starts, "ceil(enters)", "floor(crossings[position + 1])", extent
    )
