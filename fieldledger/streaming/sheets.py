"""Streaming ingestion of species-list workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fieldledger.operators.sheets import deduplicate_lines, workbook_summaries
from fieldledger.schemas import INVENTORY_SHEETS, ddl
from fieldledger.sources.folders import Folder
from fieldledger.sources.tables import Tables
from fieldledger.streaming.arrivals import Inbox

LINES_TABLE = "lines"

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start(inbox: Inbox, lookups: Tables, out: Folder) -> StreamingQuery:
    """Deduplicate incoming workbook lines and append them to ``lines``.

    A workbook may be resent years later, so there is no watermark and the state retains every line's key.
    The state is therefore stored on disk in RocksDB, regardless of the session's state store provider.
    """
    lines = deduplicate_lines(inbox.read(lookups.spark, INVENTORY_SHEETS))
    conf = lookups.spark.conf
    previous_provider = conf.get(_STATE_STORE_PROVIDER_KEY)
    conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        return inbox.start(
            lines.writeStream.format("parquet").option(
                "path", (out / LINES_TABLE).path
            ),
            out,
        )
    finally:
        conf.set(_STATE_STORE_PROVIDER_KEY, previous_provider)


def result(out: Folder) -> DataFrame:
    """Return a per-workbook summary of the lines ingested so far."""
    return workbook_summaries(
        out.spark.read.schema(ddl(INVENTORY_SHEETS)).parquet((out / LINES_TABLE).path)
    )
