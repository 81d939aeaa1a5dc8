"""Streaming import of transect rows."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fieldledger.imports.monitoring import TransectImport
from fieldledger.operators.joins import attach
from fieldledger.operators.monitoring import RunningAggregate
from fieldledger.operators.protocol import BUTTERFLY_TRANSECTS, Field, Protocol
from fieldledger.schemas import TRANSECT_STAGING
from fieldledger.sources.folders import Folder
from fieldledger.sources.store import Batch, Store
from fieldledger.sources.tables import Tables
from fieldledger.streaming.arrivals import Inbox

WEATHER_COLUMNS = {
    "id_nomenclature_tp": "tp",
    "id_nomenclature_cn": "cn",
    "id_nomenclature_vt": "vt",
}

# A later row for the same visit overwrites its weather values instead of appending to a list.
CORRECTED_WEATHER_PROTOCOL = replace(
    BUTTERFLY_TRANSECTS,
    visit_fields={
        **BUTTERFLY_TRANSECTS.visit_fields,
        **{key: Field(name, "latest") for key, name in WEATHER_COLUMNS.items()},
    },
)


def start(
    inbox: Inbox,
    lookups: Tables,
    out: Folder,
    protocol: Protocol = CORRECTED_WEATHER_PROTOCOL,
) -> StreamingQuery:
    """Import each row exactly once. Late-arriving rows are merged into the sites and visits of earlier batches."""

    def process_batch(batch: Batch, df: DataFrame) -> None:
        TransectImport(batch, lookups, protocol).run(df)

    return inbox.feed(
        TRANSECT_STAGING,
        out,
        process_batch,
        purpose=f"transects by {protocol.to_json()}",
    )


def result(out: Folder, protocol: Protocol = CORRECTED_WEATHER_PROTOCOL) -> DataFrame:
    """Return the stored visits with their observation counts and weather values."""
    store = Store(out)
    site_agg = RunningAggregate.of_site(protocol)
    visit_agg = RunningAggregate.of_visit(protocol)
    sites = store.read("sites").join(
        store.current("site_complements", ["id_base_site"]), "id_base_site"
    )
    sites = sites.select(
        "id_base_site", "base_site_name", site_agg.result("first_fid").alias("site_fid")
    )
    visits = attach(
        store.read("visits"), sites, "id_base_site", "inner", spread_by="id_base_visit"
    )
    return visits.join(
        store.current("visit_complements", ["id_base_visit"]), "id_base_visit"
    ).select(
        visit_agg.result("first_fid").alias("visit_fid"),
        "site_fid",
        visits["base_site_name"].alias("transect"),
        visits["visit_start"].alias("visit_date_min"),
        "id_digitiser",
        visit_agg.result("n_rows").alias("n_observations"),
        *(visit_agg.result(key).alias(name) for key, name in WEATHER_COLUMNS.items()),
        "id_base_site",
        "id_base_visit",
    )
