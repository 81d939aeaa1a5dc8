"""Streaming validation of sightings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldledger.imports.ledger import unseen
from fieldledger.operators.updates import append_rows
from fieldledger.operators.validation import (
    validate_sightings,
    get_valid_rows,
    get_quarantined_rows,
    explode_violations,
)
from fieldledger.schemas import OCCURRENCE_STAGING
from fieldledger.sources.folders import Folder, run_concurrently
from fieldledger.sources.store import Batch, Store
from fieldledger.sources.tables import Tables
from fieldledger.streaming.arrivals import Inbox

VIOLATION_COUNTS_TABLE = "broken_rules"
_RULE_KEY = ["id_dataset", "rule", "column_name"]


def start(inbox: Inbox, lookups: Tables, out: Folder) -> StreamingQuery:
    """Append each row exactly once to ``clean`` or ``quarantine``, and update the rule violation counts."""

    def process_batch(batch: Batch, df: DataFrame) -> None:
        store = batch.store
        processed = (
            append_rows(store.read("clean"), store.read("quarantine"))
            if store.last_batch
            else None
        )
        validated = validate_sightings(unseen(df, processed), lookups)
        _, quarantined = run_concurrently(
            batch.spark,
            lambda: batch.append("clean", lambda: get_valid_rows(validated)),
            lambda: batch.append("quarantine", lambda: get_quarantined_rows(validated)),
        )
        batch.append(
            VIOLATION_COUNTS_TABLE,
            lambda: _update_violation_counts(
                quarantined,
                store.snapshot(VIOLATION_COUNTS_TABLE) if store.last_batch else None,
            ),
        )

    return inbox.feed(OCCURRENCE_STAGING, out, process_batch)


def result(out: Folder) -> DataFrame:
    """Return the cumulative violation counts per dataset, rule and column."""
    return Store(out).snapshot(VIOLATION_COUNTS_TABLE)


def _update_violation_counts(
    quarantined: DataFrame, previous_counts: DataFrame | None
) -> DataFrame:
    new_violations = explode_violations(quarantined, "id_dataset").selectExpr(
        *_RULE_KEY, "1L AS n_rows", "fid AS first_fid", "fid AS last_fid"
    )
    return (
        append_rows(new_violations, previous_counts)
        .groupBy(*_RULE_KEY)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.min("first_fid").alias("first_fid"),
            F.max("last_fid").alias("last_fid"),
        )
    )
