"""Assign sequential row ids without a single-partition sort."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldledger.operators.joins import estimate_sort_partitions
from fieldledger.sources.scratch import materialize

# monotonically_increasing_id stores the row position in this many low bits, and the partition id in the high bits.
_POSITION_BITS = 33


def assign_ids(
    df: DataFrame, id_column: str, order_by: Sequence[str], after: int = 0
) -> DataFrame:
    """Assign consecutive ids starting at ``after + 1``, in ascending order with nulls last.

    ``order_by`` must end in a unique column. This makes the ids independent of the input partitioning and
    spreads a skewed leading value across partitions. The sorted rows are materialized before counting, so
    executor loss can't change them. Only one count per partition is collected to the driver.
    """
    sort_columns = [F.asc_nulls_last(name) for name in order_by]
    if n_partitions := estimate_sort_partitions(df):
        ordered = df.repartitionByRange(
            n_partitions, *sort_columns
        ).sortWithinPartitions(*sort_columns)
    else:
        ordered = df.orderBy(*sort_columns)
    materialized = materialize(
        ordered.withColumn(id_column, F.monotonically_increasing_id())
    )
    partition_id_sql = f"int(shiftright({id_column}, {_POSITION_BITS}))"
    row_counts = dict(materialized.groupBy(F.expr(partition_id_sql)).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))),
        initial=after + 1,
    )
    offset_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id_sql}]"
    )
    return materialized.withColumn(
        id_column,
        F.expr(f"{offset_sql} + ({id_column} & {(1 << _POSITION_BITS) - 1}L)"),
    )


def largest_ids(id_sources: Iterable[tuple[str, DataFrame | None]]) -> dict[str, int]:
    """Return the maximum of each id column across its paired DataFrames, or 0 if they are all empty or None."""
    id_sources = list(id_sources)
    id_columns = list(dict(id_sources))
    id_dfs = [
        df.selectExpr(f"'{name}' AS name", f"{name} AS id")
        for name, df in id_sources
        if df is not None
    ]
    max_ids = (
        dict(reduce(DataFrame.union, id_dfs).groupBy("name").max("id").collect())
        if id_dfs
        else {}
    )
    return {name: max_ids.get(name) or 0 for name in id_columns}


def get_max_id(df: DataFrame | None, column: str) -> int:
    return largest_ids([(column, df)])[column]
