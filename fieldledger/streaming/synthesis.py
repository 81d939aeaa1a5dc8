"""Streaming updates to the synthesis table from newly stored occurrences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldledger.imports.ledger import unseen
from fieldledger.operators.synthesis import (
    build_stored_records,
    filter_referenced_surveys,
)
from fieldledger.operators.updates import find_new_rows, append_rows
from fieldledger.schemas import STORED_OCCURRENCES
from fieldledger.sources.folders import Folder
from fieldledger.sources.store import Batch, Store, get_latest_versions
from fieldledger.sources.tables import Tables
from fieldledger.streaming.arrivals import Inbox

SYNTHESIS_TABLE = "synthesis"
MONTHLY_TOTALS_TABLE = "monthly_totals"
# Distinct taxa per dataset and month, used to maintain an exact distinct count across batches.
MONTHLY_TAXA_TABLE = "monthly_taxa"

_MONTH_KEY = ["id_dataset", "month_start"]
_MEASURES = ("n_records", "total_min", "total_max", "n_taxa")


def start(inbox: Inbox, lookups: Tables, out: Folder) -> StreamingQuery:
    """Append each counting to the synthesis table exactly once, and update totals for the affected months only."""

    def process_batch(batch: Batch, occurrences: DataFrame) -> None:
        store = batch.store
        new_occurrences = unseen(
            occurrences, store.read(SYNTHESIS_TABLE), "id_occurrence"
        )
        records = batch.append(
            SYNTHESIS_TABLE,
            lambda: build_stored_records(
                filter_referenced_surveys(new_occurrences, lookups.stored_surveys),
                new_occurrences,
            ),
        )
        records = records.withColumn("month_start", F.trunc("date_min", "month"))
        taxa = (
            records.where("cd_nom IS NOT NULL").select(*_MONTH_KEY, "cd_nom").distinct()
        )
        new_taxa = batch.append(
            MONTHLY_TAXA_TABLE,
            lambda: find_new_rows(taxa, store.read(MONTHLY_TAXA_TABLE), taxa.columns),
        )
        batch.append(
            MONTHLY_TOTALS_TABLE,
            lambda: _update_monthly_totals(
                records, new_taxa, store.read(MONTHLY_TOTALS_TABLE)
            ),
        )

    return inbox.feed(STORED_OCCURRENCES, out, process_batch, key="id_occurrence")


def result(out: Folder) -> DataFrame:
    """Return the current totals per dataset and month."""
    return Store(out).current(MONTHLY_TOTALS_TABLE, _MONTH_KEY)


def _update_monthly_totals(
    records: DataFrame, new_taxa: DataFrame, previous_totals: DataFrame | None
) -> DataFrame:
    partial_totals = [
        records.selectExpr(
            *_MONTH_KEY,
            "1L AS n_records",
            "count_min AS total_min",
            "count_max AS total_max",
            "0L AS n_taxa",
        ),
        new_taxa.selectExpr(*_MONTH_KEY, "1L AS n_taxa"),
    ]
    if previous_totals is not None:
        partial_totals.append(
            get_latest_versions(
                previous_totals.join(
                    records.select(*_MONTH_KEY).distinct(), _MONTH_KEY, "left_semi"
                ),
                _MONTH_KEY,
            )
        )
    return (
        append_rows(*partial_totals)
        .groupBy(*_MONTH_KEY)
        .agg(*(F.sum(name).alias(name) for name in _MEASURES))
    )
