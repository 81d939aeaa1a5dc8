"""Read delivered CSV and JSON files as strings before casting, so that invalid values can be reported by column."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.functions.geojson import from_geojson, is_geojson
from fieldledger.functions.text import all_matching_cases
from fieldledger.operators.lists import BrokenKeyError
from fieldledger.operators.numbering import assign_ids
from fieldledger.operators.updates import (
    append_rows,
    conform_to_schema,
    transform_subset,
)
from fieldledger.schemas import SHAPE_SCHEMA, TableSchema, ddl
from fieldledger.sources.folders import Folder, run_concurrently
from fieldledger.sources.scratch import materialize

# Matches French spreadsheet exports: semicolon delimiter, quotes escaped by doubling, no whitespace trimming.
CSV_DIALECT = {
    "sep": ";",
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Corrupt record column: holds the raw text of a malformed line, and is listed in that row's bad_columns.
RAW_LINE_COLUMN = "whole_line"


def read_deliveries(
    spark: SparkSession,
    schema: TableSchema,
    paths: Iterable[str],
    staged: DataFrame | None = None,
    save: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Read files into the schema, adding ``delivery``, ``line_no``, ``bad_columns``, ``source_file`` and ``cells``.

    Each path is a ``*.csv``, ``*.json`` or ``*.jsonl`` file or folder. ``source_file`` and ``cells`` are set only for
    rows with bad columns. Columns are matched by name; missing columns and empty strings become null. Arrays and
    geometries are parsed from JSON, and geometries may also be GeoJSON. CSV files under one path must share a header,
    which Spark verifies. In files with CRLF line endings, line breaks inside a cell are read as LF.

    Rows without a ``fid`` are assigned one above the highest delivered or ``staged`` fid, ordered by delivery, then
    ``line_no`` if present, then read order. A duplicate or already staged ``fid`` raises ``BrokenKeyError``.
    The typed rows are materialized with ``save``, and fid assignment is deterministic for the same saved rows.
    """
    schema = schema | {"line_no": "bigint"}
    raw_schema = dict.fromkeys([*schema, RAW_LINE_COLUMN, "source_file"], "string")
    raw_dfs = (
        conform_to_schema(
            (
                _read_csv_cells(spark, path)
                if path.endswith(".csv")
                else _read_json_cells(spark, path, schema)
            ),
            raw_schema,
        ).withColumn("delivery", F.lit(path.rpartition("/")[2]))
        for path in paths
    )
    rows = save(_cast_to_schema(append_rows(*raw_dfs), schema))

    agg_exprs = "max(fid)", "min(IF(count > 1, fid, NULL))", "any(fid IS NULL)"
    max_fid, duplicate_fid, has_null_fid = (
        append_rows(rows, staged).groupBy("fid").count().selectExpr(*agg_exprs).first()
    )
    if duplicate_fid is not None:
        raise BrokenKeyError(
            f"The deliveries and staging have a fid more than once, such as {duplicate_fid}"
        )
    if has_null_fid:
        order_by = ["delivery", "line_no", "arrival"]
        rows = transform_subset(
            rows,
            F.isnull("fid"),
            lambda df: assign_ids(df, "fid", order_by, max_fid or 0),
        )
    return rows.drop("arrival")


def compute_delivery_checksums(folder: Folder) -> dict[str, str]:
    """Map the name of each delivery in a folder to a checksum of its lines."""
    names = folder.names()
    if not names:
        raise ValueError(f"There are no files to read in {folder.path}")
    if unsupported := [
        name for name in names if not name.endswith((".csv", ".json", ".jsonl"))
    ]:
        raise ValueError(
            f"Deliveries must be named *.csv, *.json or *.jsonl, unlike {unsupported[0]}"
        )
    checksum = F.xxhash64("value").cast("decimal(38, 0)").alias("checksum")
    line_hashes = (
        folder.spark.read.text((folder / name).path).select(
            F.lit(name).alias("name"), checksum
        )
        for name in names
    )
    checksums = dict(
        append_rows(*line_hashes).groupBy("name").sum("checksum").collect()
    )
    return {name: str(checksums.get(name, 0)) for name in names}


def export_csv(tables: Mapping[str, DataFrame], out: Folder) -> Folder:
    """Write each table as CSV to ``current/<name>``, and return the ``current`` folder.

    The previous export is replaced only once the new one is complete, and is archived under ``superseded``.
    """
    current = out / "current"
    superseded = out / "superseded"

    def write_export(temp_dir: Folder) -> None:
        writes = (
            partial(table.write.options(**CSV_DIALECT).csv, (temp_dir / name).path)
            for name, table in tables.items()
        )
        run_concurrently(out.spark, *writes)
        if current.exists():
            current.move_to(superseded.next_run())

    current.publish(write_export)
    return current


def _read_csv_cells(spark: SparkSession, path: str) -> DataFrame:
    header = spark.read.options(**CSV_DIALECT).csv(path).columns
    return _cells(spark, header, path, "csv", **CSV_DIALECT, enforceSchema="false")


def _read_json_cells(spark: SparkSession, path: str, schema: TableSchema) -> DataFrame:
    return _cells(spark, schema, path, "json")


def _cells(
    spark: SparkSession,
    columns: Iterable[str],
    path: str,
    file_format: str,
    **options: str,
) -> DataFrame:
    schema = ddl(dict.fromkeys([*columns, RAW_LINE_COLUMN], "string"))
    raw_df = spark.read.load(
        path, file_format, schema, columnNameOfCorruptRecord=RAW_LINE_COLUMN, **options
    )
    return raw_df.selectExpr("*", "_metadata.file_path AS source_file")


def _cast_to_schema(raw_df: DataFrame, schema: TableSchema) -> DataFrame:
    parsed = raw_df.select(
        "*",
        *(
            _parse_cell(name, data_type).alias(f"_{name}")
            for name, data_type in schema.items()
        ),
    )
    error_conditions = {
        name: f"_{name} IS NULL AND {name} != ''"
        for name, data_type in schema.items()
        if data_type != "string"
    }
    error_conditions = {
        RAW_LINE_COLUMN: f"{RAW_LINE_COLUMN} IS NOT NULL",
        **error_conditions,
    }
    is_bad = " OR ".join(error_conditions.values())
    return parsed.withColumn(
        "bad_columns", all_matching_cases(error_conditions)
    ).selectExpr(
        *(f"_{name} AS {name}" for name in schema),
        "delivery",
        "bad_columns",
        f"IF({is_bad}, source_file, NULL) AS source_file",
        f"IF({is_bad}, coalesce({RAW_LINE_COLUMN}, to_json(struct({', '.join(schema)}))), NULL) AS cells",
        "IF(_fid IS NULL, monotonically_increasing_id(), NULL) AS arrival",
    )


def _parse_cell(name: str, data_type: str) -> Column:
    """Parse a string column as ``data_type``, returning null for empty or invalid values."""
    text = f"IF({name} = '', NULL, {name})"
    if not data_type.startswith(("array", "struct")):
        return F.expr(f"try_cast({text} AS {data_type})")
    # Spark returns partial results for malformed nested values and only flags them in a corrupt record field.
    record = F.expr(f"""concat('{{"value":', {text}, '}}')""")
    parsed = F.from_json(
        record,
        f"value {data_type}, misfit string",
        {"columnNameOfCorruptRecord": "misfit"},
    )
    value = F.get(
        F.filter(F.array(parsed), lambda result: result["misfit"].isNull()), 0
    )["value"]
    return (
        F.when(is_geojson(name), from_geojson(name)).otherwise(value)
        if data_type == SHAPE_SCHEMA
        else value
    )
