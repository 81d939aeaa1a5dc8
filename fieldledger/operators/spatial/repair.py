"""Replace invalid shapes with valid ones that cover the same area."""

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldledger.operators.spatial import outlines, snapping
from fieldledger.operators.spatial.audit import (
    find_faults,
    is_suspect,
    find_suspect_shapes,
    join_shape_findings,
)
from fieldledger.operators.updates import append_rows
from fieldledger.schemas import SHAPE_SCHEMA
from fieldledger.sources.scratch import materialize

# Rounding a new vertex to doubles can create a new intersection, which another exact pass nearly always removes.
# Shapes still invalid after these passes are snap-rounded to a grid (a 30-millionth of their size), which prevents this.
EXACT_PASSES = 3

# Pickle the helper modules by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(outlines)
cloudpickle.register_pickle_by_value(snapping)


def find_repairs(
    df: DataFrame, shape_col: str = "geom_local", are_distinct: bool = False
) -> DataFrame:
    """Return ``(shape_key, fault, repaired)`` for each distinct invalid shape.

    Open rings are closed, polygons are rebuilt using the even-odd rule, and degenerate polygons
    collapse to a line or a point. Every repaired shape is revalidated. ``repaired`` is null if and
    only if the shape has a missing or non-finite coordinate, which cannot be repaired.
    Set ``are_distinct`` for the output of ``deduplicate_shapes`` to avoid hashing and shuffling it again.
    """
    candidates = (
        df.where(is_suspect(shape_col))
        if are_distinct
        else find_suspect_shapes(df, shape_col)
    )
    invalid = _find_invalid_shapes(candidates.select("shape_key", "shape"))
    repaired_by_pass = []
    pending = invalid.where("reason != 'bad_coordinate'")
    while not pending.isEmpty():
        if len(repaired_by_pass) > EXACT_PASSES:
            raise RuntimeError(
                f"Snapping left a shape invalid: {pending.first().shape}"
            )
        if len(repaired_by_pass) == EXACT_PASSES:
            originals = invalid.join(pending.select("shape_key"), "shape_key")
            pending = originals.withColumn(
                "contacts", F.lit(None).cast(invalid.schema["contacts"].dataType)
            )
        rebuilt = materialize(_rebuild_invalid_shapes(pending))
        pending = _find_invalid_shapes(rebuilt)
        repaired_by_pass.append(rebuilt.join(pending, "shape_key", "left_anti"))

    faults = invalid.selectExpr("shape_key", "reason AS fault")
    if not repaired_by_pass:
        return faults.withColumn("repaired", F.lit(None).cast(SHAPE_SCHEMA))
    return materialize(
        faults.join(
            append_rows(*repaired_by_pass).toDF("shape_key", "repaired"),
            "shape_key",
            "left",
        )
    )


def apply_repairs(
    df: DataFrame,
    repairs: DataFrame,
    shape_col: str = "geom_local",
    spread_by: str = "fid",
) -> DataFrame:
    """Replace invalid shapes with their repairs and add the ``fault`` and ``beyond_repair`` columns."""
    updates = {
        shape_col: F.coalesce("repaired", shape_col),
        "beyond_repair": F.expr("fault IS NOT NULL AND repaired IS NULL"),
    }
    return (
        join_shape_findings(df, shape_col, repairs, spread_by)
        .withColumns(updates)
        .drop("repaired")
    )


def repair_geometries(df: DataFrame, shape_col: str = "geom_local") -> DataFrame:
    """Find and repair the invalid shapes in a DataFrame."""
    return apply_repairs(df, find_repairs(df, shape_col), shape_col)


def _find_invalid_shapes(shapes: DataFrame) -> DataFrame:
    return materialize(shapes.join(find_faults(shapes), "shape_key"))


def _rebuild_invalid_shapes(invalid: DataFrame) -> DataFrame:
    redraw = outlines.redraw

    @F.arrow_udf(SHAPE_SCHEMA)
    def redraw_shapes(shapes: pa.Array, intersections: pa.Array) -> pa.Array:
        return pa.array(
            map(redraw, shapes.to_pylist(), intersections.to_pylist()), type=shapes.type
        )

    return invalid.select(
        "shape_key", redraw_shapes("shape", "contacts").alias("shape")
    )
