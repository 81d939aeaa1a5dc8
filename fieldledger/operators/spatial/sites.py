"""Spatial joins between sightings and the mapped areas linked to datasets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldledger.functions import planar
from fieldledger.functions.shapes import (
    first_vertex,
    has_vertices,
    is_usable,
    is_usable_point,
)
from fieldledger.operators.joins import attach, look_up, get_shuffle_partitions
from fieldledger.operators.spatial.segments import (
    Extent,
    deduplicate_shapes,
    explode_range_sql,
    explode_grid_rows,
    explode_nearby_cells,
    pieces,
    rings,
    segments,
    with_shape_key,
)
from fieldledger.operators.updates import append_rows, transform_subset
from fieldledger.sources.folders import run_concurrently
from fieldledger.sources.scratch import materialize

# Grid sizes in metres. They affect the number of join candidates but never the result.
_CELL_SIZE_SQL = "256D"
_CELLS_PER_BAND = 8
_NEIGHBOURHOOD_SIZE_SQL = "1024D"
_EDGES_PER_BLOCK = 32

_LINK_ID = "id_cor_dataset_site"


def select_main_sites(dataset_sites: DataFrame) -> DataFrame:
    """Return each dataset's usable site link with the lowest area id, and its count of usable areas as ``n_areas``."""
    first_link = f"min_by(struct({_LINK_ID}, id_area, geom), struct(id_area, {_LINK_ID})) AS link"
    sites_by_dataset = dataset_sites.where(is_usable("geom")).groupBy("id_dataset")
    return sites_by_dataset.agg(
        F.expr(first_link), F.expr("count(DISTINCT id_area) AS n_areas")
    ).select("id_dataset", "link.*", "n_areas")


def with_main_site(sightings: DataFrame, dataset_sites: DataFrame) -> DataFrame:
    """Add the ``select_main_sites`` columns for each sighting's dataset."""
    return look_up(sightings, select_main_sites(dataset_sites), "id_dataset").fillna(
        0, ["n_areas"]
    )


def fill_geometry_from_site(
    staging: DataFrame, dataset_sites: DataFrame, eligible: Column
) -> DataFrame:
    """Fill null geometries in eligible rows from their dataset's main site."""

    def fill_geometry(df: DataFrame) -> DataFrame:
        return (
            with_main_site(df, dataset_sites)
            .withColumn("geom_local", F.col("geom"))
            .selectExpr(*df.columns)
        )

    return transform_subset(staging, eligible & F.isnull("geom_local"), fill_geometry)


def locate_in_sites(sightings: DataFrame, dataset_sites: DataFrame) -> DataFrame:
    """Return ``(fid, id_area, own_site)`` for every sighting and area whose shapes intersect.

    Single points are matched directly. Multi-vertex shapes are deduplicated first, so each is matched once.
    """
    usable_sightings = sightings.where(is_usable("geom_local"))
    is_multi_vertex = has_vertices("geom_local", 2)
    index, shapes = run_concurrently(
        sightings.sparkSession,
        lambda: _AreaIndex(dataset_sites),
        lambda: materialize(
            deduplicate_shapes(usable_sightings.where(is_multi_vertex), "geom_local")
        ),
    )
    shape_matches = materialize(index.touched_by(shapes, "shape", ["shape_key"]))
    point_matches = index.touched_by(
        usable_sightings.where(~is_multi_vertex),
        "geom_local",
        ["fid", "id_dataset"],
        can_enclose=False,
    )
    multi_vertex_matches = attach(
        with_shape_key(usable_sightings.where(is_multi_vertex), "geom_local"),
        shape_matches,
        "shape_key",
        "inner",
    )

    own_sites = dataset_sites.selectExpr(
        "id_dataset", "id_area", "true AS own_site"
    ).distinct()
    pairs = look_up(
        point_matches.union(multi_vertex_matches.select(*point_matches.columns)),
        own_sites,
        ["id_dataset", "id_area"],
    )
    return pairs.selectExpr("fid", "id_area", "own_site IS TRUE AS own_site")


class _AreaIndex:
    """Grid index of the mapped areas that answers intersection queries using only equi-joins."""

    def __init__(self, dataset_sites: DataFrame):
        self._areas = pieces(
            dataset_sites.where(is_usable("geom")), "geom", [_LINK_ID, "id_area"]
        )
        borders = explode_nearby_cells(
            segments(rings(self._areas)), _CELL_SIZE_SQL
        ).selectExpr(
            "ix",
            "iy",
            "id_area",
            "a_x AS c_x",
            "a_y AS c_y",
            "b_x AS d_x",
            "b_y AS d_y",
        )
        self._borders, self._ray_edges = run_concurrently(
            dataset_sites.sparkSession,
            lambda: materialize(borders),
            lambda: materialize(_ray_edges(self._areas, Extent())),
        )
        self._extent = Extent.of(self._borders)

    def touched_by(
        self, df: DataFrame, shape_col: str, key: list[str], can_enclose: bool = True
    ) -> DataFrame:
        """Return the distinct pairs of row key and ``id_area`` whose shapes intersect.

        Two shapes intersect if their boundaries do or, failing that, if a whole ring of one lies
        inside a polygon of the other. A point-in-polygon test on one vertex of the ring decides the latter.
        """
        query_pieces = pieces(df, shape_col, key)

        def join_on_grid(
            query_df: DataFrame, index_df: DataFrame, x_key: str
        ) -> DataFrame:
            return look_up(query_df, index_df, [x_key, "iy"], "inner", spread_by=key[0])

        query_edges = explode_nearby_cells(
            segments(rings(query_pieces)), _CELL_SIZE_SQL, self._extent
        )
        matches = [
            join_on_grid(query_edges, self._borders, "ix").where(
                planar.segments_intersect(*"abcd")
            ),
            _find_enclosed_anchors(
                join_on_grid(
                    _extract_anchor_points(query_pieces), self._ray_edges, "band"
                ),
                key,
            ),
        ]
        if can_enclose:
            matches.append(
                _find_enclosed_anchors(
                    join_on_grid(
                        _ray_edges(query_pieces, self._extent),
                        _extract_anchor_points(self._areas),
                        "band",
                    ),
                    key,
                )
            )
        return append_rows(
            *(match.select(*key, "id_area") for match in matches)
        ).distinct()


def find_outside_own_site(
    sightings: DataFrame, dataset_sites: DataFrame, tolerance: float = 100.0
) -> DataFrame:
    """Return point sightings more than ``tolerance`` metres from every area of their dataset, with the nearest area."""
    neighbourhood_key = ["id_dataset", "ix", "iy"]
    points = (
        sightings.where(is_usable_point("geom_local"))
        .select("fid", "id_dataset", first_vertex("geom_local").alias("p"))
        .selectExpr("fid", "id_dataset", *planar.vertex_to_columns("p", "p"))
        .selectExpr(
            "*",
            f"floor(p_x / {_NEIGHBOURHOOD_SIZE_SQL}) AS ix",
            f"floor(p_y / {_NEIGHBOURHOOD_SIZE_SQL}) AS iy",
        )
    )
    edges = materialize(
        _find_candidate_edges(
            points.select(*neighbourhood_key).distinct(), dataset_sites
        )
    )

    is_inside = f"count_if(dim = 2 AND {planar.crosses_ray(*'abp')}) % 2 = 1"
    piece_distances = (
        attach(points, edges, neighbourhood_key, "inner")
        .groupBy("fid", "id_dataset", "id_area", _LINK_ID, "piece_no")
        .agg(
            F.expr(
                f"IF({is_inside}, 0D, min({planar.distance_to_segment(*'abp')})) AS distance_m"
            )
        )
    )
    nearest = piece_distances.groupBy("fid", "id_dataset").agg(
        F.expr("min(struct(distance_m, id_area)) AS nearest")
    )
    outliers = nearest.where(F.col("nearest.distance_m") > tolerance)
    return outliers.select("fid", "id_dataset", "nearest.id_area", "nearest.distance_m")


def _extract_anchor_points(pieces_df: DataFrame) -> DataFrame:
    """Return one vertex ``p`` per line, ring or standalone point, with its grid row and column band."""
    return (
        rings(pieces_df)
        .selectExpr(
            "*",
            "posexplode(IF(dim IN (1, 2), slice(ring, 1, 1), ring)) AS (vertex_no, p)",
        )
        .selectExpr(
            "*",
            "struct(piece_no, ring_no, vertex_no) AS anchor",
            *planar.vertex_to_columns("p", "p"),
        )
        .drop("piece_no", "dim", "ring_no", "ring", "vertex_no", "p")
        .selectExpr(
            "*",
            f"floor(p_x / {_CELL_SIZE_SQL} / {_CELLS_PER_BAND}) AS band",
            f"floor(p_y / {_CELL_SIZE_SQL}) AS iy",
        )
    )


def _ray_edges(pieces_df: DataFrame, extent: Extent) -> DataFrame:
    """Explode each polygon edge over the grid rows and bands from which an eastward ray could cross it.

    Bands west of the whole polygon are skipped: a point there joins to no edge and so counts as outside.
    """
    polygons = pieces_df.where("piece.dim = 2").selectExpr(
        "*", "array_min(flatten(array_compact(piece.rings)).x) AS west"
    )
    first_band = f"floor(greatest(west / {_CELL_SIZE_SQL}, {extent.first_ix}D) / {_CELLS_PER_BAND})"
    last_band = f"floor(least(greatest(a_x, b_x) / {_CELL_SIZE_SQL}, {extent.last_ix}D) / {_CELLS_PER_BAND})"
    edges = explode_grid_rows(segments(rings(polygons)), _CELL_SIZE_SQL, extent)
    return edges.selectExpr(
        "* EXCEPT (dim, ring_no, edge_no, low_x, low_y, high_x, high_y)",
        f"{explode_range_sql(first_band, last_band)} AS band",
    )


def _find_enclosed_anchors(anchors_and_edges: DataFrame, key: list[str]) -> DataFrame:
    crossings = anchors_and_edges.where(f"p_x >= west AND {planar.crosses_ray(*'abp')}")
    crossings_by_anchor = crossings.groupBy(
        *key, "id_area", _LINK_ID, "piece_no", "anchor"
    )
    return crossings_by_anchor.count().where("count % 2 = 1")


def _find_candidate_edges(
    neighbourhoods: DataFrame, dataset_sites: DataFrame
) -> DataFrame:
    """Return the candidate edges of a dataset's areas for each grid cell that contains its sightings.

    An edge is a candidate if it could be the nearest to a point in the cell or cross an eastward ray from it.
    Blocks of consecutive edges are pruned by bounding box before per-edge distances are computed.
    """
    keys = neighbourhoods.columns
    cell_size = _NEIGHBOURHOOD_SIZE_SQL
    areas = pieces(
        dataset_sites.where(is_usable("geom")),
        "geom",
        ["id_dataset", "id_area", _LINK_ID],
    )
    block_key = ["id_dataset", _LINK_ID, "piece_no", "dim", "ring_no", "block_no"]
    edges = segments(rings(areas)).withColumn(
        "block_no", F.expr(f"edge_no DIV {_EDGES_PER_BLOCK}")
    )
    bounds = {
        "west": "least(a_x, b_x)",
        "east": "greatest(a_x, b_x)",
        "south": "least(a_y, b_y)",
        "north": "greatest(a_y, b_y)",
    }
    edges = edges.withColumns({name: F.expr(expr) for name, expr in bounds.items()})
    bboxes = edges.groupBy(*block_key).agg(
        *(
            agg_func(name).alias(name)
            for name, agg_func in zip(bounds, (F.min, F.max) * 2)
        )
    )
    cells = neighbourhoods.repartition(
        get_shuffle_partitions(neighbourhoods.sparkSession), *keys
    ).selectExpr(
        "*",
        f"(ix + 0.5D) * {cell_size} AS middle_x",
        f"(iy + 0.5D) * {cell_size} AS middle_y",
    )

    def prune_candidates(
        pairs: DataFrame, min_distance: str, max_distance: str
    ) -> DataFrame:
        # A point is at most half a diagonal from the cell centre, so its nearest edge is at most
        # one diagonal farther from the centre than the centre's own nearest edge.
        could_be_nearest = f"{min_distance} <= reach + 1.5D * {cell_size}"
        could_cross_ray = f"dim = 2 AND iy BETWEEN floor(south / {cell_size}) AND floor(north / {cell_size}) AND east >= ix * {cell_size}"
        upper_bound = F.min(F.expr(max_distance)).over(Window.partitionBy(*keys))
        return (
            pairs.withColumn("reach", upper_bound)
            .where(f"{could_be_nearest} OR {could_cross_ray}")
            .drop("reach", *bounds)
        )

    min_bbox_distance = "hypot(greatest(west - middle_x, middle_x - east, 0), greatest(south - middle_y, middle_y - north, 0))"
    max_bbox_distance = "hypot(greatest(east - middle_x, middle_x - west), greatest(north - middle_y, middle_y - south))"
    candidate_blocks = prune_candidates(
        look_up(cells, bboxes, "id_dataset", "inner", spread_by="ix"),
        min_bbox_distance,
        max_bbox_distance,
    )
    edge_distance = planar.distance_to_segment("a", "b", "middle")
    candidate_edges = prune_candidates(
        look_up(candidate_blocks, edges, block_key, "inner", spread_by="ix"),
        edge_distance,
        edge_distance,
    )
    return candidate_edges.select(
        *keys, "id_area", _LINK_ID, "piece_no", "dim", "a_x", "a_y", "b_x", "b_y"
    )
