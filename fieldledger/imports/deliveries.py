"""Incrementally load delivered files into a staging table, processing each file once.

The output folder is a store that follows the input table naming convention, so the next job can read it directly:

    <staging table>.parquet    the initial rows, plus one batch per load
    quarantine.parquet         malformed rows, with their source file and failing columns
    deliveries.parquet         the name and checksum of each loaded delivery
    loaded_rows.parquet        the source delivery and line number of each fid
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldledger.schemas import INPUT_TABLES
from fieldledger.sources.files import compute_delivery_checksums, read_deliveries
from fieldledger.sources.folders import Folder
from fieldledger.sources.store import Batch, Store

QUARANTINE = "quarantine.parquet"
DELIVERIES = "deliveries.parquet"
LOADED_ROWS = "loaded_rows.parquet"


def append_deliveries(
    store: Store,
    table: str,
    deliveries: Folder,
    initial_rows: DataFrame | None = None,
    fill_missing: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Append deliveries with a new name or checksum to a staging table, and return the full table.

    The table is seeded with ``initial_rows``. ``fill_missing`` can fill in missing values in the valid rows. Existing
    rows are never modified, and rerunning an interrupted load assigns the same fids.
    """
    spark = store.spark
    schema = INPUT_TABLES[table]
    staging_table = f"{table}.parquet"
    new_deliveries = {
        (table, *delivery)
        for delivery in compute_delivery_checksums(deliveries).items()
    }
    if (loaded := store.read(DELIVERIES)) is not None:
        checksum_matches = loaded.where(
            F.col("checksum").isin([checksum for *_, checksum in new_deliveries])
        )
        new_deliveries -= set(
            checksum_matches.select("table_name", "delivery", "checksum").collect()
        )
    new_deliveries = sorted(new_deliveries)

    def load_batch(batch: Batch) -> None:
        staged = store.read(staging_table) or initial_rows
        paths = [(deliveries / name).path for _, name, _ in new_deliveries]
        parsed = read_deliveries(
            spark, schema, paths, staged, lambda df: batch.step("typed", lambda: df)
        )
        parsed, is_valid = (
            parsed.withColumn("table_name", F.lit(table)),
            F.size("bad_columns") == 0,
        )
        quarantine_columns = [
            "table_name",
            "fid",
            "source_file",
            "bad_columns",
            "cells",
        ]
        batch.inherit(
            {} if initial_rows is None else {staging_table: lambda: initial_rows}
        )
        batch.append_all(
            {
                staging_table: lambda: fill_missing(
                    parsed.where(is_valid).select(*schema)
                ),
                QUARANTINE: lambda: parsed.where(~is_valid).select(*quarantine_columns),
                LOADED_ROWS: lambda: parsed.where(is_valid).select(
                    "table_name", "fid", "delivery", "line_no"
                ),
                DELIVERIES: lambda: spark.range(1).select(
                    F.inline(F.array(*map(_delivery_to_struct, new_deliveries)))
                ),
            }
        )

    if new_deliveries:
        store.run(
            hashlib.sha256(repr(new_deliveries).encode()).hexdigest()[:16], load_batch
        )
    return store.read(staging_table)


def _delivery_to_struct(delivery: tuple[str, str, str]) -> Column:
    names = "table_name", "delivery", "checksum"
    return F.struct(*(F.lit(value).alias(name) for name, value in zip(names, delivery)))
