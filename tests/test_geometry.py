import json
import math
import random

import pytest

from fieldledger.operators.spatial import repair
from fieldledger.plans.geometry import jobs
from fieldledger.plans.monitoring.jobs import build_sites
from tests import expected, plane
from tests.made_up import line, piece, point, polygon, shape, make_sighting, square
from tests.support import (
    assert_same_rows,
    group_by_key,
    read_input_rows,
    index_by_key,
    select_columns,
    collect_rows,
    drop_columns,
)


def group_rows_by_shape(data_dir):
    """Return a (geometry, rows) pair for each distinct non-null geometry in occurrence staging."""
    groups = group_by_key(
        read_input_rows(data_dir, "occurrence_staging"), "geom_local"
    ).values()
    return [(rows[0]["geom_local"], rows) for rows in groups if rows[0]["geom_local"]]


def test_audit_matches_brute_force_edge_comparison(spark, data_dir):
    expected_rows = []
    for geometry, rows in group_rows_by_shape(data_dir):
        reason = plane.fault(geometry)
        audit_fields = {
            "is_valid": reason is None,
            "reason": reason,
            "n_vertices": len(plane.vertices(geometry)),
        }
        expected_rows += [{"fid": row["fid"], **audit_fields} for row in rows]
    assert_same_rows(
        collect_rows(jobs.audit_geometries(spark, data_dir)), expected_rows
    )


def test_repaired_geometries_are_valid_and_preserve_footprint(spark, data_dir, out):
    report = index_by_key(
        collect_rows(jobs.repair_geometries(spark, data_dir, str(out))), "fid"
    )
    expected_staging = [
        row
        for row in read_input_rows(data_dir, "occurrence_staging")
        if not row["geom_local"]
    ]
    expected_quarantine = []
    for geometry, rows in group_rows_by_shape(data_dir):
        reason = plane.fault(geometry)
        outcomes = [report.pop(row["fid"]) for row in rows if reason]
        if reason is None:
            expected_staging += rows
        elif reason == "bad_coordinate":
            assert {(*outcome.values(),)[1:] for outcome in outcomes} == {
                ("quarantined", None, None, None)
            }
            expected_quarantine += rows
        else:
            ((status, dimension, area, repaired_json),) = {
                (*outcome.values(),)[1:] for outcome in outcomes
            }
            repaired = json.loads(repaired_json)
            assert (status, repaired["srid"], plane.fault(repaired)) == (
                "repaired",
                geometry["srid"],
                None,
            )
            assert dimension == max(
                (dim for dim, _ in plane.pieces(repaired)), default=None
            )
            expected_area = pytest.approx(
                plane.even_odd_area(geometry), rel=1e-7, abs=1e-5
            )
            assert (
                area == expected_area and plane.even_odd_area(repaired) == expected_area
            )
            assert all(
                plane.Footprint(repaired).distance(vertex) < 1e-6
                for vertex in plane.vertices(geometry)
            )
            expected_staging += [row | {"geom_local": repaired} for row in rows]
    assert not report
    assert_same_rows(read_input_rows(out, "occurrence_staging"), expected_staging)
    assert_same_rows(
        drop_columns(read_input_rows(out, "quarantine"), "fault"), expected_quarantine
    )
    assert jobs.repair_geometries(spark, str(out)).isEmpty()


def test_repair_produces_expected_geometry_types_and_parts(spark, tables):
    cases = {
        1: (
            polygon([(0, 0), (2, 2), (2, 0), (0, 2), (0, 0)]),
            "MultiPolygon",
            [[4], [4]],
            2,
        ),
        2: (polygon(square(0, 0, 4), square(6, 6, 1)), "MultiPolygon", [[5], [5]], 17),
        3: (polygon(square(0, 0, 4)[:-1], square(1, 1, 1)), "Polygon", [[5, 5]], 15),
        4: (polygon([(0, 0), (1, 0), (1, 5), (1, 0), (0, 0)]), "LineString", [[3]], 0),
        5: (line((3, 3), (3, 3)), "Point", [[1]], 0),
        6: (polygon([]), "GeometryCollection", [], 0),
    }
    input_dir = tables(
        occurrence_staging=[
            make_sighting(fid, geom_local=case[0]) for fid, case in cases.items()
        ]
    )
    report = index_by_key(collect_rows(jobs.repair_geometries(spark, input_dir)), "fid")
    for fid, (_, expected_type, expected_ring_sizes, expected_area) in cases.items():
        repaired = json.loads(report[fid]["repaired"])
        ring_sizes = [
            [len(ring) for ring in rings] for _, rings in plane.pieces(repaired)
        ]
        assert (repaired["type"], ring_sizes, report[fid]["area"]) == (
            expected_type,
            expected_ring_sizes,
            expected_area,
        )


@pytest.mark.parametrize(
    ("n_vertices", "exact_passes"), [(300, repair.EXACT_PASSES), (40, 0)]
)
def test_self_intersecting_ring_is_repaired_exactly_or_by_snapping(
    spark, tables, monkeypatch, n_vertices, exact_passes
):
    monkeypatch.setattr(repair, "EXACT_PASSES", exact_passes)
    uniform = random.Random(0).uniform
    invalid_polygon = polygon(
        [(uniform(0, 100), uniform(0, 100)) for _ in range(n_vertices)]
    )
    (row,) = collect_rows(
        jobs.repair_geometries(
            spark,
            tables(occurrence_staging=[make_sighting(1, geom_local=invalid_polygon)]),
        )
    )
    repaired = json.loads(row["repaired"])
    assert (row["status"], row["dimension"], plane.fault(repaired)) == (
        "repaired",
        2,
        None,
    )
    assert (
        set(plane.vertices(invalid_polygon)) <= set(plane.vertices(repaired))
        and 2_000 < row["area"] < 5_000
    )


def test_audit_detects_single_self_intersection_in_large_ring(spark, tables):
    valid_ring = [
        (5000 * math.cos(n * math.tau / 30_000), 5000 * math.sin(n * math.tau / 30_000))
        for n in range(30_000)
    ]
    invalid_ring = [*valid_ring[:777], *valid_ring[777:800][::-1], *valid_ring[800:]]
    rows = [
        make_sighting(fid, geom_local=polygon(ring + ring[:1]))
        for fid, ring in enumerate([valid_ring, invalid_ring])
    ]
    result = collect_rows(jobs.audit_geometries(spark, tables(occurrence_staging=rows)))
    assert {row["fid"]: row["reason"] for row in result} == {
        0: None,
        1: "self_crossing",
    }


def test_reprojected_vertices_round_trip_to_lambert_93(spark, data_dir, out):
    result = index_by_key(
        collect_rows(jobs.reproject_geometries(spark, data_dir, str(out))),
        "fid",
        "piece_no",
        "ring_no",
        "vertex_no",
    )
    output_rows = read_input_rows(out, "occurrence_staging")
    assert_same_rows(
        drop_columns(output_rows, "geom_4326"),
        read_input_rows(data_dir, "occurrence_staging"),
    )
    for row in output_rows:
        local_geom = row["geom_local"]
        wgs84_geom = row["geom_4326"]
        assert (wgs84_geom is not None) == plane.is_usable(local_geom)
        assert wgs84_geom is None or (wgs84_geom["type"], wgs84_geom["srid"]) == (
            local_geom["type"],
            4326,
        )
        for piece_no, part in enumerate(local_geom["pieces"] if wgs84_geom else [], 1):
            for ring_no, ring in enumerate((part and part["rings"]) or [], 1):
                for vertex_no, vertex in enumerate(ring or [], 1):
                    actual = result.pop((row["fid"], piece_no, ring_no, vertex_no))
                    assert (
                        math.dist(
                            plane.to_lambert_93(actual["lon"], actual["lat"]),
                            (vertex["x"], vertex["y"]),
                        )
                        < 1e-3
                    )
    assert not result


def test_reprojection_matches_known_wgs84_coordinates(spark, tables):
    input_dir = tables(
        occurrence_staging=[
            make_sighting(1, geom_local=line((0, 0), (-140_000, 330_000)))
        ]
    )
    origin, rouen = sorted(
        collect_rows(jobs.reproject_geometries(spark, input_dir)),
        key=lambda row: row["vertex_no"],
    )
    assert (origin["lon"], origin["lat"]) == pytest.approx((3, 46.5), abs=1e-9)
    assert (rouen["lon"], rouen["lat"]) == pytest.approx(
        (1.069631, 49.454012), abs=1e-6
    )


def test_filled_altitudes_match_brute_force_cell_scan(spark, data_dir, out):
    terrain = expected.terrain(data_dir)
    expected_staging = [
        terrain.filled(row) if expected.is_pending(row) else row
        for row in read_input_rows(data_dir, "occurrence_staging")
    ]
    pending_rows = [
        row | {"conflict": expected.has_altitude_conflict(row)}
        for row in expected_staging
        if expected.is_pending(row)
    ]
    result = collect_rows(jobs.fill_altitudes(spark, data_dir, str(out)))
    assert_same_rows(
        result,
        select_columns(pending_rows, "fid", "altitude_min", "altitude_max", "conflict"),
    )
    assert_same_rows(read_input_rows(out, "occurrence_staging"), expected_staging)


def test_filled_altitudes_match_hand_computed_bounds(spark, tables):
    multi_cell_line = line((10, 10), (600, 10))
    cases = [
        (make_sighting(1, altitude_min=12), (12, 12)),
        (
            make_sighting(
                2, altitude_min=5, geom_local=shape("MultiPoint", piece(0, [(0, 0)]))
            ),
            (5, 10),
        ),
        (make_sighting(3, geom_local=multi_cell_line), (10, 30)),
        (make_sighting(4, geom_local=multi_cell_line, altitude_min=5), (5, 30)),
        (make_sighting(5, geom_local=point(-1, 0)), (None, None)),
        (make_sighting(6, geom_local=line((100, 0), (250, 250))), (10, 10)),
        (make_sighting(7, geom_local=line((100, 0), (250, 249))), (10, 20)),
    ]
    result = index_by_key(
        collect_rows(
            jobs.fill_altitudes(
                spark, tables(occurrence_staging=[row for row, _ in cases])
            )
        ),
        "fid",
    )
    for row, expected_bounds in cases:
        assert (
            result[row["fid"]]["altitude_min"],
            result[row["fid"]]["altitude_max"],
        ) == expected_bounds


def test_site_altitudes_match_brute_force_cell_scan(spark, data_dir):
    expected_rows = []
    for dataset_site in read_input_rows(data_dir, "dataset_sites"):
        cell_altitudes = expected.terrain(data_dir).under(dataset_site["geom"])
        bounds = {
            "n_cells": len(cell_altitudes),
            "altitude_min": min(cell_altitudes, default=None),
            "altitude_max": max(cell_altitudes, default=None),
        }
        expected_rows.append(
            select_columns([dataset_site], "id_cor_dataset_site", "id_area")[0] | bounds
        )
    assert_same_rows(
        collect_rows(jobs.site_altitude_ranges(spark, data_dir)), expected_rows
    )


def test_site_geometry_fills_only_pending_rows_with_null_geometry(spark, tables, out):
    dataset_sites = [
        {"id_cor_dataset_site": 1, "id_area": 9, "id_dataset": 1, "geom": point(9, 9)},
        {"id_cor_dataset_site": 2, "id_area": 5, "id_dataset": 1, "geom": point(5, 5)},
        {"id_cor_dataset_site": 3, "id_area": 1, "id_dataset": 1, "geom": None},
    ]
    rows = [
        make_sighting(1, geom_local=None),
        make_sighting(2),
        make_sighting(3, geom_local=None, import_valid=False),
    ]
    jobs.fill_geometry_from_site(
        spark, tables(occurrence_staging=rows, dataset_sites=dataset_sites), str(out)
    )
    geometries_by_fid = {
        row["fid"]: row["geom_local"]
        for row in read_input_rows(out, "occurrence_staging")
    }
    assert geometries_by_fid == {1: point(5, 5), 2: point(0, 0), 3: None}


def test_sighting_site_spatial_join_matches_brute_force(spark, data_dir):
    dataset_sites = read_input_rows(data_dir, "dataset_sites")
    site_footprints = [
        (site["id_area"], plane.Footprint(site["geom"]))
        for site in dataset_sites
        if plane.is_usable(site["geom"])
    ]
    dataset_area_keys = {
        (site["id_dataset"], site["id_area"]) for site in dataset_sites
    }
    expected_rows = []
    for footprint, rows in (
        (plane.Footprint(geometry), rows)
        for geometry, rows in group_rows_by_shape(data_dir)
        if plane.is_usable(geometry)
    ):
        for area_id in {
            area_id
            for area_id, site_footprint in site_footprints
            if footprint.touches(site_footprint)
        }:
            expected_rows += [
                {
                    "fid": row["fid"],
                    "id_area": area_id,
                    "own_site": (row["id_dataset"], area_id) in dataset_area_keys,
                }
                for row in rows
            ]
    assert_same_rows(
        collect_rows(jobs.locate_sightings_in_sites(spark, data_dir)), expected_rows
    )


def test_distance_to_nearest_dataset_site_matches_brute_force(spark, data_dir):
    dataset_sites = [
        site
        for site in read_input_rows(data_dir, "dataset_sites")
        if plane.is_usable(site["geom"])
    ]
    sites_by_dataset = group_by_key(
        [site | {"ground": plane.Footprint(site["geom"])} for site in dataset_sites],
        "id_dataset",
    )
    result = index_by_key(
        collect_rows(jobs.sightings_outside_own_site(spark, data_dir)), "fid"
    )
    for geometry, rows in group_rows_by_shape(data_dir):
        for dataset, dataset_rows in group_by_key(rows, "id_dataset").items():
            if not (
                plane.is_usable(geometry)
                and geometry["type"] == "Point"
                and dataset in sites_by_dataset
            ):
                continue
            distance, area_id = min(
                (site["ground"].distance(plane.vertices(geometry)[0]), site["id_area"])
                for site in sites_by_dataset[dataset]
            )
            for row in dataset_rows if distance > 100 else []:
                actual = result.pop(row["fid"])
                assert (actual["id_area"], actual["distance_m"]) == (
                    area_id,
                    pytest.approx(distance, rel=1e-12),
                )
    assert not result
