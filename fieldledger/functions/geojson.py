"""Convert between shapes and GeoJSON geometries (RFC 7946) for exchange with spatial databases and GIS tools."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldledger.schemas import LOCAL_SRID

# Single-part GeoJSON geometry types, ordered by dimension.
_GEOMETRY_TYPES_SQL = "array('Point', 'LineString', 'Polygon')"
_MEMBER_FIELDS = "type: string, coordinates: string"
_GEOMETRY_SCHEMA = f"struct<{_MEMBER_FIELDS}, geometries: array<struct<{_MEMBER_FIELDS}>>, crs: struct<properties: struct<name: string>>>"


def _let_sql(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def is_geojson(text: str) -> Column:
    return F.col(text).contains('"coordinates"') | F.col(text).contains('"geometries"')


def from_geojson(text: str) -> Column:
    """Parse a GeoJSON geometry into a shape, or return null if the text isn't a geometry.

    The SRID is the trailing number of the ``crs`` name and defaults to ``LOCAL_SRID``. Z coordinates are dropped.
    """
    # Pad with brackets so that every type's coordinates have the nesting depth of a MultiPolygon.
    dim = (
        f"int(array_position({_GEOMETRY_TYPES_SQL}, replace(member.type, 'Multi')) - 1)"
    )
    pad_depth = f"3 - {dim} - int(startswith(member.type, 'Multi'))"
    padded = f"concat(repeat('[', {pad_depth}), member.coordinates, repeat(']', {pad_depth}))"
    vertices = "transform(ring, xy -> named_struct('x', get(xy, 0), 'y', get(xy, 1)))"
    nested = f"""transform(from_json({padded}, 'array<array<array<array<double>>>>'),
        rings -> transform(rings, ring -> {vertices}))"""
    parts = """CASE member.type
        WHEN 'MultiPoint' THEN transform(nested[0][0], vertex -> array(array(vertex)))
        WHEN 'MultiLineString' THEN transform(nested[0], ring -> array(ring))
        ELSE nested END"""
    pieces = _let_sql(
        "nested",
        nested,
        f"transform({parts}, rings -> named_struct('dim', {dim}, 'rings', rings))",
    )
    single_member = "array(named_struct('type', geometry.type, 'coordinates', geometry.coordinates))"
    members = f"coalesce(geometry.geometries, {single_member})"
    all_pieces = (
        f"flatten(transform({members}, member -> IF({dim} >= 0, {pieces}, NULL)))"
    )
    srid = f"coalesce(try_cast(regexp_substr(geometry.crs.properties.name, '[0-9]+$') AS int), {LOCAL_SRID})"
    shape = f"IF(pieces IS NULL, NULL, named_struct('type', geometry.type, 'srid', {srid}, 'pieces', pieces))"
    return F.expr(
        _let_sql(
            "geometry",
            f"from_json({text}, '{_GEOMETRY_SCHEMA}')",
            _let_sql("pieces", all_pieces, shape),
        )
    )


def _member_struct_sql(geometry_type: str, coordinates: str) -> str:
    return f"named_struct('type', '{geometry_type}', 'coordinates', to_json({coordinates}))"


def to_geojson(shape: str) -> Column:
    """Serialize a shape with finite coordinates as valid GeoJSON, preserving its type if its pieces match that type.

    Rings are closed and oriented by the right-hand rule. Degenerate rings (fewer than three distinct vertices) and
    the holes of a degenerate shell are written as lines or points. Zero-length lines are written as points.
    """
    rings = "transform(filter(piece.rings, ring -> size(ring) > 0), ring -> transform(ring, v -> array(v.x, v.y)))"
    cross_product = "(r[i][0] - r[0][0]) * (xy[1] - r[0][1]) - (r[i][1] - r[0][1]) * (xy[0] - r[0][0])"
    signed_area = f"aggregate(transform(slice(r, 2, size(r)), (xy, i) -> {cross_product}), 0D, (total, part) -> total + part)"
    # Comparing against two vertices takes linear time, unlike array_distinct on nested arrays.
    has_three_distinct = _let_sql(
        "others", "array_remove(r, r[0])", "exists(others, xy -> xy != others[0])"
    )
    closed_rings = f"transform(filter(rings, r -> {has_three_distinct}), r -> IF(r[0] = element_at(r, -1), r, array_append(r, r[0])))"
    polygon = _member_struct_sql(
        "Polygon",
        f"transform({closed_rings}, (r, n) -> IF({signed_area} * IF(n = 0, 1, -1) < 0, reverse(r), r))",
    )
    to_line_or_point = f"r -> IF(exists(r, xy -> xy != r[0]), {_member_struct_sql('LineString', 'r')}, {_member_struct_sql('Point', 'r[0]')})"
    piece_members = f"""CASE
        WHEN piece.dim = 2 AND exists(slice(rings, 1, 1), r -> {has_three_distinct})
        THEN array_prepend(transform(filter(rings, r -> NOT {has_three_distinct}), {to_line_or_point}), {polygon})
        WHEN piece.dim IN (1, 2) THEN transform(rings, {to_line_or_point})
        ELSE transform(flatten(rings), xy -> {_member_struct_sql('Point', 'xy')}) END"""
    members = f"flatten(array_compact(transform({shape}.pieces, piece -> {_let_sql('rings', rings, piece_members)})))"
    members_json = """transform(members, m -> concat('{"type":"', m.type, '","coordinates":', m.coordinates, '}'))"""
    geometry = f"""CASE
        WHEN members.type = array({shape}.type) THEN {members_json}[0]
        WHEN startswith({shape}.type, 'Multi') AND array_distinct(members.type) = array(substr({shape}.type, 6))
        THEN concat('{{"type":"', {shape}.type, '","coordinates":[', array_join(members.coordinates, ','), ']}}')
        ELSE concat('{{"type":"GeometryCollection","geometries":[', array_join({members_json}, ','), ']}}') END"""
    return F.expr(_let_sql("members", members, geometry))
