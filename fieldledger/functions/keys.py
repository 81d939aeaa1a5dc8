"""Compact hash keys that replace multi-column grouping and join keys and keep vertex arrays out of shuffles.

Rows get the same key when all hashed values are equal (null-safe). Keys are 128-bit hashes, so even among
a trillion distinct rows the probability of any collision is about one in 10^15.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldledger.functions.shapes import single_ring_sql


def hash_key(*values: str) -> Column:
    """Hash SQL expressions into a key. All must be scalar, except that the last may be a flat array without nulls."""
    return _hash_parts(*map(_null_flagged_sql, values))


def geometry_hash_key(shape: str, *extra_values: str) -> Column:
    """Hash a shape and any extra values (as in ``hash_key``) into a key. NaN equals NaN, and -0.0 equals 0.0."""
    # Hashing a nested value ignores its nulls and array boundaries, so hash those explicitly.
    vertex_null_mask = "int(v IS NULL) + 2 * int(v.x IS NULL) + 4 * int(v.y IS NULL)"
    ring = (
        f"struct({_array_length_sql('ring')}, transform(ring, v -> {vertex_null_mask}))"
    )
    rings = (
        f"{_array_length_sql('piece.rings')}, transform(piece.rings, ring -> {ring})"
    )
    piece = f"struct(piece IS NULL, piece.dim IS NULL, {rings})"
    # A single ring without nulls has no nested structure to encode.
    not_null_checks = (
        f"array_contains({single_ring_sql(shape)}.{axis}, double('nan')) IS FALSE"
        for axis in "xy"
    )
    is_flat = (
        f"get({shape}.pieces, 0).dim IS NOT NULL AND {' AND '.join(not_null_checks)}"
    )
    structure = [
        *(f"{part} IS NULL" for part in (shape, f"{shape}.type", f"{shape}.srid")),
        _array_length_sql(f"{shape}.pieces"),
        _array_length_sql(single_ring_sql(shape)),
        f"IF({is_flat}, NULL, transform({shape}.pieces, piece -> {piece}))",
    ]
    return _hash_parts(*structure, shape, *map(_null_flagged_sql, extra_values))


def _null_flagged_sql(value: str) -> str:
    # xxhash64 skips nulls, so add an explicit null flag.
    return f"{value} IS NULL, {value}"


def _array_length_sql(array: str) -> str:
    return f"coalesce(array_size({array}), -1)"


def _hash_parts(*parts: str) -> Column:
    hex_hashes = (
        f"lpad(hex(xxhash64({seed}, {', '.join(parts)})), 16, '0')" for seed in (1, 2)
    )
    return F.expr(f"unhex(concat({', '.join(hex_hashes)}))")
