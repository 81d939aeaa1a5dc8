"""SQL builders for planar point and segment geometry. A point ``p`` is stored in the columns ``p_x`` and ``p_y``.

The expressions use only arithmetic on flat columns, so joins that use them compile to tight loops.
"""

from __future__ import annotations


def vertex_to_columns(vertex: str, prefix: str) -> list[str]:
    """Return select expressions that flatten a ``struct<x, y>`` into two coordinate columns."""
    return [f"{vertex}.{axis} AS {prefix}_{axis}" for axis in "xy"]


def side(a: str, b: str, p: str) -> str:
    """Compute the orientation of ``p``: 1 if left of the line from ``a`` to ``b``, -1 if right, 0 if collinear."""
    return (
        f"signum(({b}_x - {a}_x) * ({p}_y - {a}_y) - ({b}_y - {a}_y) * ({p}_x - {a}_x))"
    )


def bboxes_intersect(a: str, b: str, c: str, d: str) -> str:
    """Check whether the bounding boxes of segments ``ab`` and ``cd`` overlap or touch."""
    return " AND ".join(
        f"least({a}_{axis}, {b}_{axis}) <= greatest({c}_{axis}, {d}_{axis}) AND "
        f"least({c}_{axis}, {d}_{axis}) <= greatest({a}_{axis}, {b}_{axis})"
        for axis in "xy"
    )


def on_segment(a: str, b: str, p: str) -> str:
    return f"({side(a, b, p)} = 0 AND {bboxes_intersect(a, b, p, p)})"


def segments_cross(a: str, b: str, c: str, d: str) -> str:
    """Check whether ``ab`` and ``cd`` intersect at exactly one point that isn't an endpoint of either."""
    return f"({side(a, b, c)} * {side(a, b, d)} < 0 AND {side(c, d, a)} * {side(c, d, b)} < 0)"


def segments_intersect(a: str, b: str, c: str, d: str) -> str:
    """Check whether ``ab`` and ``cd`` share at least one point. Either segment may have zero length."""
    straddle = f"{side(a, b, c)} * {side(a, b, d)} <= 0 AND {side(c, d, a)} * {side(c, d, b)} <= 0"
    return f"({bboxes_intersect(a, b, c, d)} AND {straddle})"


def are_collinear_opposite(a: str, b: str, c: str, d: str) -> str:
    """Check whether ``ab`` and ``cd`` are collinear and point in opposite directions."""
    dot_product = (
        f"({b}_x - {a}_x) * ({d}_x - {c}_x) + ({b}_y - {a}_y) * ({d}_y - {c}_y)"
    )
    return f"({side(a, b, c)} = 0 AND {side(a, b, d)} = 0 AND {dot_product} < 0)"


def crosses_ray(a: str, b: str, p: str) -> str:
    """Check whether ``ab`` crosses the ray cast east from ``p``. An odd crossing count puts ``p`` inside a polygon."""
    return f"(({a}_y > {p}_y) != ({b}_y > {p}_y) AND {side(a, b, p)} = signum({b}_y - {a}_y))"


def distance_to_segment(a: str, b: str, p: str) -> str:
    dx = f"({b}_x - {a}_x)"
    dy = f"({b}_y - {a}_y)"
    px = f"({p}_x - {a}_x)"
    py = f"({p}_y - {a}_y)"
    fraction = f"least(1, greatest(0, try_divide({px} * {dx} + {py} * {dy}, {dx} * {dx} + {dy} * {dy})))"
    return f"sqrt(pow({px} - {fraction} * {dx}, 2) + pow({py} - {fraction} * {dy}, 2))"
