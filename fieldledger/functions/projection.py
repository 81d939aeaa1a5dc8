"""Closed-form reprojection from Lambert-93 metres (EPSG:2154) to longitude and latitude (EPSG:4326).

Uses the inverse Lambert conformal conic formulas from J. P. Snyder, *Map Projections: A
Working Manual*, USGS Professional Paper 1395 (1987). The two datums are treated as identical.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldledger.functions.shapes import is_usable
from fieldledger.schemas import WORLD_SRID

# The defining parameters of EPSG:2154, on the GRS80 ellipsoid.
SEMI_MAJOR_AXIS = 6378137.0
FLATTENING = 1 / 298.257222101
STANDARD_PARALLELS = (44.0, 49.0)
ORIGIN_LATITUDE = 46.5
ORIGIN_LONGITUDE = 3.0
FALSE_EASTING = 700000.0
FALSE_NORTHING = 6600000.0

_E2 = FLATTENING * (2 - FLATTENING)


def _parallel_radius(latitude: float) -> float:
    phi = math.radians(latitude)
    return SEMI_MAJOR_AXIS * math.cos(phi) / math.sqrt(1 - _E2 * math.sin(phi) ** 2)


def _isometric_latitude(latitude: float) -> float:
    sin_phi = math.sin(math.radians(latitude))
    eccentricity = math.sqrt(_E2)
    return math.atanh(sin_phi) - eccentricity * math.atanh(eccentricity * sin_phi)


_SOUTH, _NORTH = STANDARD_PARALLELS
_CONE_CONSTANT = math.log(_parallel_radius(_SOUTH) / _parallel_radius(_NORTH)) / (
    _isometric_latitude(_NORTH) - _isometric_latitude(_SOUTH)
)
_EQUATOR_RADIUS = (
    _parallel_radius(_SOUTH)
    / _CONE_CONSTANT
    * math.exp(_CONE_CONSTANT * _isometric_latitude(_SOUTH))
)
_APEX_NORTHING = FALSE_NORTHING + _EQUATOR_RADIUS * math.exp(
    -_CONE_CONSTANT * _isometric_latitude(ORIGIN_LATITUDE)
)

# Coefficients by k in: latitude = chi + sum(coefficient * sin(k * chi)), where chi is the conformal latitude.
_SINE_SERIES = {
    2: _E2 / 2 + 5 * _E2**2 / 24 + _E2**3 / 12 + 13 * _E2**4 / 360,
    4: 7 * _E2**2 / 48 + 29 * _E2**3 / 240 + 811 * _E2**4 / 11520,
    6: 7 * _E2**3 / 120 + 81 * _E2**4 / 1120,
    8: 4279 * _E2**4 / 161280,
}


def _vertices_to_wgs84_sql(vertices: str) -> str:
    """Build SQL that reprojects an array of vertices to longitude (``x``) and latitude (``y``)."""
    dx = f"(v.x - {FALSE_EASTING!r}D)"
    dy = f"({_APEX_NORTHING!r}D - v.y)"
    conformal_lat = f"pi() / 2 - 2 * atan(pow(hypot({dx}, {dy}) / {_EQUATOR_RADIUS!r}D, {1 / _CONE_CONSTANT!r}D))"
    longitude = (
        f"{ORIGIN_LONGITUDE!r}D + degrees(atan2({dx}, {dy}) / {_CONE_CONSTANT!r}D)"
    )
    series = " + ".join(
        f"{coefficient!r}D * sin({k} * chi)" for k, coefficient in _SINE_SERIES.items()
    )
    return f"""zip_with({vertices}, transform({vertices}, v -> {conformal_lat}),
        (v, chi) -> named_struct('x', {longitude}, 'y', degrees(chi + {series})))"""


def reproject_to_wgs84(shape: str) -> Column:
    """Reproject a shape to EPSG:4326, preserving its type and structure. Returns null if it fails ``is_usable``."""
    pieces = f"""transform({shape}.pieces,
        piece -> named_struct('dim', piece.dim, 'rings', transform(piece.rings, ring -> {_vertices_to_wgs84_sql("ring")})))"""
    reprojected = F.expr(
        f"named_struct('type', {shape}.type, 'srid', {WORLD_SRID}, 'pieces', {pieces})"
    )
    return F.when(is_usable(shape), reprojected)
