"""Insert and update operations for immutable tables. Each returns a new DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldledger.operators.joins import attach, fits_broadcast, with_bloom_filter_flag
from fieldledger.schemas import TableSchema


def conform_to_schema(
    rows: DataFrame, schema: TableSchema, defaults: Mapping[str, object] | None = None
) -> DataFrame:
    """Select exactly the schema's columns by name, filling missing columns with their default or null."""
    existing_columns, defaults = set(rows.columns), defaults or {}
    missing = {
        name: F.lit(defaults.get(name)).cast(dtype)
        for name, dtype in schema.items()
        if name not in existing_columns
    }
    return rows.withColumns(missing).select(*schema)


def append_rows(*tables: DataFrame | None) -> DataFrame:
    """Union the tables by column name, filling missing columns with null. ``None`` inputs are skipped."""
    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(union, (table for table in tables if table is not None))


def find_new_rows(
    rows: DataFrame, target: DataFrame | None, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``target``, or all rows if the target does not exist yet."""
    if target is None:
        return rows
    return rows.join(target.select(*key), list(key), "left_anti").select(*rows.columns)


def update_where(
    rows: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update columns where ``condition`` is true. All assignments are evaluated against the original row."""
    return rows.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in assignments.items()
        }
    )


def transform_subset(
    rows: DataFrame, condition: Column, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` only to rows where ``condition`` is true, so the other rows bypass its shuffles."""
    is_selected = condition.eqNullSafe(True)
    return append_rows(rows.where(~is_selected), transform(rows.where(is_selected)))


def update_from(
    rows: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    row_id: str = "fid",
    only: Column | None = None,
) -> DataFrame:
    """Overwrite columns with the non-null values from ``source``, joining on ``key``.

    ``source`` must be unique on ``key`` so that the row count is preserved. Columns found only in the source are
    added. If ``only`` is given, rows where it is not true are unchanged and get nulls in the added columns. Those
    rows are not shuffled, nor are most of the remaining rows that have no match in the source.
    """
    if only is not None and not fits_broadcast(source):
        update = partial(update_from, source=source, key=key, row_id=row_id)
        return transform_subset(
            with_bloom_filter_flag(rows, source, key, "_passes"),
            only & F.col("_passes"),
            update,
        ).drop("_passes")
    update_columns = [name for name in source.columns if name not in key]
    flagged = rows.withColumn("_chosen", F.lit(True) if only is None else only)
    joined = attach(
        flagged,
        source.withColumnsRenamed({name: f"_new_{name}" for name in update_columns}),
        key,
        "left",
        row_id,
    )
    select_exprs = {name: name for name in rows.columns}
    for name in update_columns:
        select_exprs[name] = (
            f"coalesce(IF(_chosen, _new_{name}, NULL), {select_exprs.get(name, 'NULL')}) AS {name}"
        )
    return joined.selectExpr(*select_exprs.values())
