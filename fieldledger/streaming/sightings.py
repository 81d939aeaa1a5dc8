"""Streaming import of sightings from staging files."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fieldledger.functions.json_fields import extract_integer
from fieldledger.imports.ledger import LEDGER
from fieldledger.imports.sightings import import_sightings
from fieldledger.operators.joins import attach
from fieldledger.operators.spatial.terrain import Terrain
from fieldledger.schemas import OCCURRENCE_LINEAGE_KEY, OCCURRENCE_STAGING
from fieldledger.sources.folders import Folder
from fieldledger.sources.store import BATCH_COLUMN, Batch, Store
from fieldledger.sources.tables import Tables
from fieldledger.streaming.arrivals import Inbox


def start(inbox: Inbox, lookups: Tables, out: Folder) -> StreamingQuery:
    """Import each pending row exactly once, using the processing date as its import date.

    Rows are grouped into surveys per batch, so a late-arriving row starts a new survey.
    Deliver each survey in a single file.
    """
    terrain = Terrain(lookups.terrain_cells)

    def process_batch(batch: Batch, df: DataFrame) -> None:
        ledger = batch.store.read(LEDGER)
        import_sightings(
            batch,
            df,
            lookups,
            datetime.date.today(),
            ledger,
            write_staging=False,
            terrain=terrain,
        )

    return inbox.feed(OCCURRENCE_STAGING, out, process_batch)


def result(out: Folder) -> DataFrame:
    """Return the stored sightings, each with the number of the batch that imported it."""
    store = Store(out)
    countings = store.read("countings").select(
        "id_occurrence", "count_min", "count_max"
    )
    surveys = store.read("surveys").select(
        "id_releve", "id_dataset", "altitude_min", "altitude_max"
    )
    occurrences = attach(
        store.read("occurrences"),
        surveys,
        "id_releve",
        "inner",
        spread_by="id_occurrence",
    )
    return occurrences.join(countings, "id_occurrence").select(
        extract_integer("additional_fields", OCCURRENCE_LINEAGE_KEY).alias("fid"),
        "id_dataset",
        "cd_nom",
        "nom_cite",
        "count_min",
        "count_max",
        "altitude_min",
        "altitude_max",
        occurrences[BATCH_COLUMN].cast("bigint").alias("batch_no"),
        "id_releve",
        "id_occurrence",
    )
