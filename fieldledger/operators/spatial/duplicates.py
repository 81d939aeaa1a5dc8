"""Cluster point sightings that are likely duplicate reports of the same observation.

Two sightings are linked if they have the same taxon and day, different digitisers, and are within a
distance threshold. A rare species can attract many reports at one location, so a full pairwise self-join
is avoided. Sightings are bucketed into grid cells, and cell pairs are classified by their bounding boxes:

* too far apart, all from one digitiser, or already in one cluster: skip the pair;
* entirely within the distance threshold: merge all their sightings into one cluster;
* sparse: compare their sightings pairwise;
* otherwise: subdivide both cells and classify the subcells in the next iteration.

The result is exact. Typical data needs a single iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldledger.functions.shapes import first_vertex, is_usable_point
from fieldledger.operators.graphs import connected_components, relabel
from fieldledger.operators.joins import attach
from fieldledger.operators.updates import append_rows
from fieldledger.sources.scratch import materialize

# A cell pair is sparse if it needs at most this many pairwise comparisons.
SPARSE_PAIRS = 1024

_TAXON_DAY_KEY = ["cd_nom", "day"]
_POINT_KEY = [*_TAXON_DAY_KEY, "x", "y", "id_digitiser"]
_CELL_KEY = [*_TAXON_DAY_KEY, "ix", "iy"]
_OTHER_CELL_KEY = [*_TAXON_DAY_KEY, "other_ix", "other_iy"]


def cluster_duplicates(sightings: DataFrame, max_distance: float = 50.0) -> DataFrame:
    """Return ``(fid, cluster_fid, cluster_size, n_digitisers)`` for every sighting linked to another."""
    points = materialize(
        sightings.where(
            "cd_nom IS NOT NULL AND date_min IS NOT NULL AND id_digitiser IS NOT NULL"
        )
        .where(is_usable_point("geom_local"))
        .withColumn("p", first_vertex("geom_local"))
        .selectExpr(
            "fid", "cd_nom", "date(date_min) AS day", "p.x", "p.y", "id_digitiser"
        )
    )
    # Exact duplicates have the same links, so deduplicate them before clustering.
    distinct_points = materialize(
        points.groupBy(*_POINT_KEY).agg(
            F.expr("min(fid) AS spot"), F.expr("count(*) AS n_rows")
        )
    )
    distinct_points = _cluster_points(distinct_points, max_distance)

    clusters = distinct_points.groupBy("cluster").agg(
        F.expr("min(spot) AS cluster_fid"),
        F.expr("sum(n_rows) AS cluster_size"),
        F.expr("count(DISTINCT id_digitiser) AS n_digitisers"),
    )
    members = attach(
        distinct_points,
        clusters.where("n_digitisers > 1"),
        "cluster",
        "inner",
        spread_by="spot",
    )
    return attach(points, materialize(members), _POINT_KEY, "inner").select(
        "fid", "cluster_fid", "cluster_size", "n_digitisers"
    )


def _cluster_points(points: DataFrame, max_distance: float) -> DataFrame:
    """Return the points that may have a link, each labelled with its ``cluster``."""
    side = max_distance * 1.001
    points = points.withColumn("cluster", F.col("spot"))
    cells = _cells(_assign_grid_cells(points, side))
    # Generate each pair of neighbouring cells once, from its western or southern cell.
    neighbour_offsets = (
        "inline(array((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))) AS (dx, dy)"
    )
    candidates = cells.selectExpr("*", neighbour_offsets).selectExpr(
        "*", "try_add(ix, dx) AS other_ix", "try_add(iy, dy) AS other_iy"
    )
    pairs = materialize(_classify_cell_pairs(candidates, cells, max_distance))
    points = attach(
        _assign_grid_cells(points, side),
        _explode_cell_pairs(pairs),
        _CELL_KEY,
        "left_semi",
        spread_by="spot",
    )

    while True:
        points = materialize(points)
        links = append_rows(
            _build_cell_links(points, pairs),
            _build_point_links(points, pairs, max_distance),
        )
        points = relabel(points, "cluster", connected_components(links), "spot")
        dense_pairs = pairs.where("verdict = 'split'")
        if dense_pairs.isEmpty():
            return materialize(points)
        side /= 2
        points = _assign_grid_cells(points, side)
        cells = _cells(points)
        pairs = materialize(
            _classify_cell_pairs(
                _subdivide_cell_pairs(dense_pairs).join(cells, _CELL_KEY),
                cells,
                max_distance,
            )
        )


def _assign_grid_cells(points: DataFrame, side: float) -> DataFrame:
    return points.withColumns(
        {"ix": F.floor(F.col("x") / side), "iy": F.floor(F.col("y") / side)}
    )


def _cells(points: DataFrame) -> DataFrame:
    bound_exprs = (
        f"{agg_func}({column}) AS {agg_func}_{column}"
        for column in ("x", "y", "id_digitiser", "cluster")
        for agg_func in ("min", "max")
    )
    return points.groupBy(*_CELL_KEY).agg(
        F.expr(f"struct(count(*) AS n, {', '.join(bound_exprs)}) AS box")
    )


def _classify_cell_pairs(
    candidates: DataFrame, cells: DataFrame, max_distance: float
) -> DataFrame:
    """Return the cell pairs that can add a link, each with a ``verdict`` of join, compare or split."""

    def bounds_sql(column: str) -> tuple[str, str]:
        return (
            f"least(box.min_{column}, other.min_{column})",
            f"greatest(box.max_{column}, other.max_{column})",
        )

    gaps = [
        f"greatest(box.min_{axis} - other.max_{axis}, other.min_{axis} - box.max_{axis}, 0)"
        for axis in "xy"
    ]
    widths = [f"({high} - {low})" for low, high in map(bounds_sql, "xy")]
    verdict_sql = f"""CASE WHEN {_within_distance_sql(*widths, max_distance)} THEN 'join'
        WHEN double(box.n) * other.n <= {SPARSE_PAIRS} THEN 'compare' ELSE 'split' END"""
    return (
        candidates.join(cells.toDF(*_OTHER_CELL_KEY, "other"), _OTHER_CELL_KEY)
        .where(
            f"{_within_distance_sql(*gaps, max_distance)} AND {' < '.join(bounds_sql('id_digitiser'))} AND {' < '.join(bounds_sql('cluster'))}"
        )
        .selectExpr(
            *_CELL_KEY,
            "other_ix",
            "other_iy",
            f"{bounds_sql('cluster')[0]} AS joint_cluster",
            f"{verdict_sql} AS verdict",
        )
    )


def _within_distance_sql(dx: str, dy: str, max_distance: float) -> str:
    return f"sqrt({dx} * {dx} + {dy} * {dy}) <= {float(max_distance)!r}D"


def _explode_cell_pairs(pairs: DataFrame) -> DataFrame:
    cells_sql = "inline(array(struct(ix, iy), struct(other_ix AS ix, other_iy AS iy)))"
    return pairs.selectExpr(*_TAXON_DAY_KEY, "joint_cluster", cells_sql)


def _build_cell_links(points: DataFrame, pairs: DataFrame) -> DataFrame:
    """Build one link per point in a merged cell and one per merged pair, however many pairs a cell is in."""
    merged_cells = _explode_cell_pairs(
        pairs.where("verdict = 'join'")
    ).withColumnRenamed("joint_cluster", "cluster")
    representatives = merged_cells.groupBy(*_CELL_KEY).agg(
        F.min("cluster").alias("hub")
    )
    members = append_rows(
        points.select(*_CELL_KEY, "cluster", "spot"),
        merged_cells.withColumn("spot", F.col("cluster")),
    )
    return attach(
        members, representatives, _CELL_KEY, "inner", spread_by="spot"
    ).selectExpr("cluster AS a", "hub AS b")


def _build_point_links(
    points: DataFrame, pairs: DataFrame, max_distance: float
) -> DataFrame:
    sparse_pairs = pairs.where("verdict = 'compare'")
    sparse_points = attach(
        points,
        _explode_cell_pairs(sparse_pairs),
        _CELL_KEY,
        "left_semi",
        spread_by="spot",
    )
    cell_points = sparse_points.selectExpr(
        *_CELL_KEY, "struct(x, y, id_digitiser, cluster) AS p"
    )
    return (
        sparse_pairs.join(cell_points, _CELL_KEY)
        .join(cell_points.toDF(*_OTHER_CELL_KEY, "q"), _OTHER_CELL_KEY)
        .where(
            f"p.id_digitiser != q.id_digitiser AND {_within_distance_sql('(p.x - q.x)', '(p.y - q.y)', max_distance)}"
        )
        .selectExpr("p.cluster AS a", "q.cluster AS b")
    )


def _subdivide_cell_pairs(pairs: DataFrame) -> DataFrame:
    """Expand each cell pair into all pairs of its quadrants, on a grid with half the cell size."""
    index_columns = ["ix", "iy", "other_ix", "other_iy"]
    subcell_exprs = (
        f"2 * {column} + bit_get(quarters, {bit}) AS {column}"
        for bit, column in enumerate(index_columns)
    )
    return pairs.selectExpr("*", "explode(sequence(0, 15)) AS quarters").selectExpr(
        *_TAXON_DAY_KEY, *subcell_exprs
    )
