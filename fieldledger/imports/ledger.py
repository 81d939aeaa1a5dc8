"""Track the rows a store has processed, so that none is imported or reported twice."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldledger.operators.joins import prevent_large_broadcast
from fieldledger.operators.updates import find_new_rows, append_rows
from fieldledger.sources.scratch import materialize
from fieldledger.sources.store import BATCH_COLUMN, Store, get_latest_versions

# One row per imported staging row, with its assigned ids.
LEDGER = "imported_rows"
# Rejected rows and their rejection reasons. A row is recorded again only if its reason changes.
REJECTS = "rejects"
# The staging rows with their ids written back.
STAGING = "staging"

# The import date used when a job doesn't specify one. Fixed so that results are reproducible.
DEFAULT_RUN_DATE = datetime.date(2026, 1, 15)


def unseen(df: DataFrame, processed: DataFrame | None, key: str = "fid") -> DataFrame:
    """Return the rows whose key isn't in ``processed``.

    Keys increase with arrival order, so filtering on the incoming key range lets Parquet skip most of the history.
    Only the key column is joined to the history. Full rows are anti-joined only if some were already processed.
    """
    if processed is None:
        return df
    min_key, max_key = df.agg(F.min(key), F.max(key)).first()
    processed_keys = prevent_large_broadcast(
        processed.where(F.col(key).between(min_key, max_key)).select(key)
    )
    duplicate_keys = materialize(df.select(key).join(processed_keys, key, "left_semi"))
    return df if duplicate_keys.isEmpty() else find_new_rows(df, duplicate_keys, [key])


def get_new_rejects(
    store: Store, rejects: DataFrame, key: Sequence[str] = ("fid", "reasons")
) -> DataFrame:
    return find_new_rows(rejects, store.read(REJECTS), key)


def get_import_outcomes(store: Store, key: Sequence[str] = ("fid",)) -> DataFrame:
    """Return the ``status`` of every processed row, along with the ledger columns for ``imported`` rows."""
    imported = store.read(LEDGER)
    rejects = store.read(REJECTS)
    status = (
        "status" if "status" in rejects.columns else F.lit("rejected").alias("status")
    )
    rejects = rejects.select(*key, status, BATCH_COLUMN)
    if store.last_batch > 1:
        rejects = find_new_rows(get_latest_versions(rejects, key), imported, key)
    return append_rows(imported.withColumn("status", F.lit("imported")), rejects)
