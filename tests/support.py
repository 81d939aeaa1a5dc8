"""Helpers for comparing job outputs with expected results."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from fieldledger.plans.definitions import load_sql_definition
from fieldledger.schemas import INPUT_TABLES


def collect_rows(table: DataFrame | Path | str) -> list[dict]:
    """Return the rows of a DataFrame or an on-disk Parquet table as dicts."""
    return (
        table.toArrow() if isinstance(table, DataFrame) else pq.read_table(table)
    ).to_pylist()


def read_input_rows(data_dir: Path | str, table_name: str, *columns: str) -> list[dict]:
    return pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns) or None
    ).to_pylist()


def run_reference_sql(data_dir: Path | str, query_name: str) -> list[dict]:
    """Run the named SQL definition in DuckDB against the tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for table_name in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        result = connection.execute(load_sql_definition(query_name))
        columns = [column[0] for column in result.description]
        return [dict(zip(columns, row)) for row in result.fetchall()]


def frozen(value):
    """Recursively convert a value to a hashable form in which NaNs compare equal."""
    if isinstance(value, dict):
        return tuple((key, frozen(item)) for key, item in sorted(value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(map(frozen, value))
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    actual_counts = Counter(map(frozen, actual))
    expected_counts = Counter(map(frozen, expected))
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    if unexpected or missing:
        examples = [
            [dict(row) for row in sorted(rows, key=str)[:3]]
            for rows in (unexpected, missing)
        ]
        raise AssertionError(
            f"{len(unexpected)} unexpected: {examples[0]}\n{len(missing)} missing: {examples[1]}"
        )


def select_columns(rows: list[dict], *columns: str) -> list[dict]:
    return [{name: row[name] for name in columns} for row in rows]


def drop_columns(rows: list[dict], *columns: str) -> list[dict]:
    return [
        {name: value for name, value in row.items() if name not in columns}
        for row in rows
    ]


def index_by_key(rows: list[dict], *key: str) -> dict:
    """Index rows by the given key columns, asserting that the key is unique."""
    rows_by_key = {
        row[key[0]] if len(key) == 1 else tuple(row[name] for name in key): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def group_by_key(rows: list[dict], *key: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[frozen([row[name] for name in key])].append(row)
    return groups


def assert_ids_match_natural_key(
    rows: list[dict], id_column: str, *natural_key: str
) -> None:
    """Assert that IDs are non-null and map one-to-one to natural key values."""
    assert all(row[id_column] is not None for row in rows)
    assert (
        len(group_by_key(rows, id_column))
        == len(group_by_key(rows, *natural_key))
        == len(group_by_key(rows, id_column, *natural_key))
    )
