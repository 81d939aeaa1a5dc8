import json
import math
from fractions import Fraction
from itertools import pairwise

from fieldledger.functions.geojson import to_geojson
from fieldledger.plans.geometry.jobs import export_worklist_layer
from fieldledger.plans.loading.jobs import load_transect_files
from fieldledger.sources.tables import Tables
from tests import plane
from tests.support import read_input_rows, index_by_key, collect_rows

RING = [[0, 0], [4, 0], [0, 4.5], [0, 0]]
GEOMETRIES = [
    {"type": "Point", "coordinates": [1, 2]},
    {"type": "LineString", "coordinates": RING[:2]},
    {"type": "Polygon", "coordinates": [RING, RING[::-1]]},
    {"type": "MultiPoint", "coordinates": RING[:1]},
    {"type": "MultiPoint", "coordinates": RING},
    {"type": "MultiLineString", "coordinates": [RING[:2], RING[1:]]},
    {"type": "MultiPolygon", "coordinates": [[RING], [RING, RING[::-1]]]},
    {"type": "GeometryCollection", "geometries": []},
]
GEOMETRIES.append({"type": "GeometryCollection", "geometries": GEOMETRIES[:3]})
# Deliberately invalid: an unknown geometry type, and coordinates with the wrong nesting depth.
INVALID_GEOMETRIES = [
    {"type": "Circle", "coordinates": [1, 2]},
    {"type": "Point", "coordinates": RING},
]


def test_geojson_round_trips_unchanged(spark, tables, tmp_path, out):
    wgs84_point = GEOMETRIES[0] | {
        "crs": {"type": "name", "properties": {"name": "EPSG:4326"}}
    }
    rows = [
        {"fid": fid, "geom_local": geometry}
        for fid, geometry in enumerate([*GEOMETRIES, wgs84_point, *INVALID_GEOMETRIES])
    ]
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "a.json").write_text("\n".join(map(json.dumps, rows)))
    load_transect_files(spark, tables(), str(out), str(tmp_path / "files"))

    loaded_df = (
        Tables(spark, str(out))
        .transect_staging.orderBy("fid")
        .select("geom_local.srid", to_geojson("geom_local"))
    )
    assert [(srid, json.loads(geojson)) for srid, geojson in loaded_df.collect()] == [
        *((2154, geometry) for geometry in GEOMETRIES),
        (4326, GEOMETRIES[0]),
    ]
    assert [row["bad_columns"] for row in read_input_rows(out, "quarantine")] == [
        ["geom_local"]
    ] * len(INVALID_GEOMETRIES)


def positions(node) -> list:
    if isinstance(node, dict):
        return positions(node.get("coordinates") or node["geometries"])
    return (
        [node]
        if isinstance(node[0], float)
        else [position for child in node for position in positions(child)]
    )


def assert_valid_geojson(geometry: dict) -> None:
    """Assert that line strings and polygon rings conform to RFC 7946."""
    geom_type = geometry["type"]
    coordinates = geometry.get("coordinates")
    parts = (
        [{"type": geom_type[5:], "coordinates": part} for part in coordinates]
        if geom_type.startswith("Multi")
        else []
    )
    for part in geometry.get("geometries", parts):
        assert_valid_geojson(part)
    assert geom_type != "LineString" or len(coordinates) >= 2
    for ring_index, ring in enumerate(coordinates if geom_type == "Polygon" else []):
        area = sum(
            Fraction(a[0]) * Fraction(b[1]) - Fraction(a[1]) * Fraction(b[0])
            for a, b in pairwise(ring)
        )
        assert (
            len(ring) >= 4
            and ring[0] == ring[-1]
            and (-area if ring_index else area) > -1e-15
        )


def test_worklist_layer_exports_unlinked_sightings_as_valid_geojson_with_all_vertices(
    spark, data_dir, out
):
    result = collect_rows(export_worklist_layer(spark, data_dir, str(out)))
    output_lines = [
        line
        for path in out.glob("worklist.geojsonl/part*")
        for line in path.read_text("utf-8").splitlines()
    ]
    assert sorted(output_lines) == sorted(row["feature"] for row in result)
    features = index_by_key([json.loads(line) for line in output_lines], "id")
    for row in read_input_rows(data_dir, "occurrence_staging"):
        if row["id_occurrence"] is None:
            feature = features.pop(row["fid"])
            assert feature["properties"]["nom_cite"] == row["nom_cite"]
            exported_positions = (
                positions(feature["geometry"]) if feature["geometry"] else []
            )
            expected_vertices = (
                plane.vertices(row["geom_local"])
                if plane.is_usable(row["geom_local"])
                else []
            )
            projected_vertices = {
                plane.to_lambert_93(*position) for position in exported_positions
            }
            assert len(projected_vertices) == len(set(expected_vertices))
            assert all(
                any(math.dist(a, b) < 1e-3 for a in projected_vertices)
                for b in expected_vertices
            )
            if exported_positions:
                assert_valid_geojson(feature["geometry"])
    assert not features
