"""End-to-end import jobs. Each is idempotent: it can be interrupted and rerun on the same ``out_dir`` without duplicates."""

from __future__ import annotations

import datetime
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.functions.workflow import is_draft, is_waiting
from fieldledger.imports.inventory import import_inventory
from fieldledger.imports.ledger import (
    DEFAULT_RUN_DATE,
    LEDGER,
    STAGING,
    get_import_outcomes,
)
from fieldledger.imports.monitoring import TransectImport
from fieldledger.imports.monitoring_layout import LEVELS
from fieldledger.imports.sightings import (
    ExistingTables,
    bootstrap_store,
    read_input_tables,
    import_sightings,
    resume_sightings,
)
from fieldledger.operators.joins import attach, salted_join
from fieldledger.operators.protocol import BUTTERFLY_TRANSECTS, Protocol
from fieldledger.operators.sheets import LINE_KEY
from fieldledger.operators.spatial.sites import fill_geometry_from_site
from fieldledger.operators.synthesis import build_synthesis
from fieldledger.operators.updates import append_rows, conform_to_schema, update_from
from fieldledger.operators.validation import find_draft_blockers
from fieldledger.schemas import MONITORING_IDS, OCCURRENCE_STAGING, TRANSECT_STAGING
from fieldledger.sources.folders import run_concurrently
from fieldledger.sources.scratch import materialize, resolve_output_folder
from fieldledger.sources.store import BATCH_COLUMN, INHERITED_BATCH, Batch, Store
from fieldledger.sources.tables import Tables

# Input tables read by each import.
LIVE_TABLES = ("occurrence_staging", "stored_surveys", "stored_occurrences")
SIGHTING_STORE_TABLES = (*LIVE_TABLES, "taxa")
OCCURRENCE_REFERENCE_TABLES = ("taxa", "persons", "terms", "registers", "terrain_cells")
OCCURRENCE_INPUTS = (*LIVE_TABLES, *OCCURRENCE_REFERENCE_TABLES)
INVENTORY_INPUTS = (
    "inventory_sheets",
    "persons",
    "taxa",
    "terms",
    "registers",
    "dataset_sites",
    "terrain_cells",
)
TRANSECT_INPUTS = ("transect_staging", "persons", "terms", "registers")

EXAMPLE_PROTOCOL = resources.files(__package__) / "team_walks.json"

# Store purpose shared by the jobs that can run sequentially against the same copy of the sighting store.
_SIGHTINGS = "sightings"
_SIGHTING_RESULT_COLUMNS = [
    "fid",
    "status",
    "survey_fid",
    "altitude_min",
    "altitude_max",
    "nom_cite",
    "date_import",
    "id_releve",
    "id_occurrence",
    "id_counting",
]
_NEW_ID_COLUMNS = list(MONITORING_IDS.values())
_STORED_ID_COLUMNS = [level.stored_id for level in LEVELS]


def import_occurrences(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: datetime.date = DEFAULT_RUN_DATE,
    on_error: str = "quarantine",
) -> DataFrame:
    """Import approved sightings into the survey, observer, occurrence, counting and synthesis tables.

    The first run copies the stored surveys and occurrences to ``out_dir``; every run appends to that copy
    and writes staging back with ids and import date. Returns each row's status and, if imported, its ids.
    """
    tables = Tables(spark, data_dir)
    store = Store(resolve_output_folder(spark, out_dir), _SIGHTINGS)
    _import_sightings(
        store,
        tables,
        tables.version(OCCURRENCE_INPUTS),
        tables.occurrence_staging,
        run_date,
        on_error,
    )
    return get_import_outcomes(store).select(*_SIGHTING_RESULT_COLUMNS)


def import_occurrences_on_sites(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: datetime.date = DEFAULT_RUN_DATE,
    on_error: str = "quarantine",
) -> DataFrame:
    """Like ``import_occurrences``, but first fill the missing geometry of pending sightings from their dataset's site."""
    tables = Tables(spark, data_dir)
    store = Store(resolve_output_folder(spark, out_dir), _SIGHTINGS)
    batch_label = tables.version([*OCCURRENCE_INPUTS, "dataset_sites"])
    staging = fill_geometry_from_site(
        tables.occurrence_staging, tables.dataset_sites, is_waiting()
    )
    _import_sightings(store, tables, batch_label, staging, run_date, on_error)
    return get_import_outcomes(store).select(*_SIGHTING_RESULT_COLUMNS)


def import_and_export_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: datetime.date = DEFAULT_RUN_DATE,
    on_error: str = "quarantine",
) -> DataFrame:
    """Import sightings if not already imported, and export staging and the store using the input schemas.

    The three tables under ``export`` can replace the input tables of any downstream job.
    Returns each exported survey with its number of observers, occurrences and countings.
    """
    inputs = Tables(spark, data_dir)
    store = Store(resolve_output_folder(spark, out_dir), _SIGHTINGS)
    batch_label = inputs.version(OCCURRENCE_INPUTS)
    _import_sightings(
        store,
        inputs,
        batch_label,
        inputs.occurrence_staging,
        run_date,
        on_error,
        export=True,
    )
    if not store.last_export.exists():
        export_tables = read_input_tables(store.read) | {
            "occurrence_staging": store.snapshot(STAGING).drop("id_counting")
        }
        store.last_export.publish(lambda attempt: attempt.write_tables(export_tables))
    exported = Tables(spark, store.last_export.path)
    survey_counts = exported.stored_occurrences.groupBy("id_releve").agg(
        F.expr("count(*) AS n_occurrences"),
        F.expr("sum(size(countings)) AS n_countings"),
    )
    surveys = exported.stored_surveys.selectExpr(
        "id_releve", "id_dataset", "bigint(size(observers)) AS n_observers"
    )
    return surveys.join(survey_counts, "id_releve", "left").fillna(
        0, ["n_occurrences", "n_countings"]
    )


def import_with_shared_occurrences(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: datetime.date = DEFAULT_RUN_DATE,
    on_error: str = "quarantine",
) -> DataFrame:
    """Like ``import_occurrences``, but rows of a survey that differ only in their counts share one occurrence.

    Every row still becomes a counting. Returns each row's status and, if imported, its stored counting.
    """
    tables = Tables(spark, data_dir)
    store = Store(
        resolve_output_folder(spark, out_dir), "sightings with shared occurrences"
    )
    batch_label = tables.version(OCCURRENCE_INPUTS)
    _import_sightings(
        store,
        tables,
        batch_label,
        tables.occurrence_staging,
        run_date,
        on_error,
        share_occurrences=True,
    )
    taxa = (
        store.read("occurrences")
        .where(F.col(BATCH_COLUMN) != INHERITED_BATCH)
        .select("id_occurrence", "cd_nom")
    )
    countings = (
        store.read("countings")
        .where(F.col(BATCH_COLUMN) != INHERITED_BATCH)
        .drop("id_occurrence", BATCH_COLUMN)
    )
    imported = attach(store.read(LEDGER), taxa, "id_occurrence").join(
        countings, "id_counting"
    )
    outcomes = append_rows(
        imported.withColumn("status", F.lit("imported")),
        get_import_outcomes(store).where("status != 'imported'"),
    )
    return outcomes.select(
        *(
            "fid",
            "status",
            "survey_fid",
            "occurrence_fid",
            "n_countings",
            "cd_nom",
            "nom_cite",
        ),
        *(
            "id_nomenclature_life_stage",
            "id_nomenclature_sex",
            "count_min",
            "count_max",
            "date_import",
        ),
        *("id_releve", "id_occurrence", "id_counting"),
    )


def import_into_live_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: datetime.date = DEFAULT_RUN_DATE,
    on_error: str = "quarantine",
    store_dir: str | None = None,
) -> DataFrame:
    """Import sightings into a store where users insert, update and delete records between runs.

    Each run uses the current staging and stored tables in ``store_dir`` (default: ``data_dir``) as the source of truth
    and writes their new state to ``export/batch=<n>``, which should then replace them. No state is carried over from
    earlier runs, so deleted records are never restored. Returns the rows imported by each run, with their ids.
    """
    reference_tables = Tables(spark, data_dir)
    live_tables = Tables(spark, store_dir or data_dir)
    store = Store(
        resolve_output_folder(spark, out_dir), "sightings added to a live store"
    )

    def process_batch(batch: Batch) -> None:
        existing = ExistingTables(
            live_tables.stored_surveys, live_tables.stored_occurrences
        )
        batch_tables = import_sightings(
            batch,
            live_tables.occurrence_staging,
            reference_tables,
            run_date,
            None,
            on_error,
            existing,
        )
        updated_tables = {
            name: append_rows(getattr(live_tables, name), new_rows)
            for name, new_rows in read_input_tables(batch_tables.get).items()
        }
        batch.export(
            updated_tables
            | {"occurrence_staging": batch_tables[STAGING].select(*OCCURRENCE_STAGING)}
        )

    store.run(
        f"{live_tables.version(LIVE_TABLES)}.{reference_tables.version(OCCURRENCE_REFERENCE_TABLES)}",
        process_batch,
    )
    return store.read(LEDGER).selectExpr(
        "fid", f"{BATCH_COLUMN} AS run_no", *_SIGHTING_RESULT_COLUMNS[2:]
    )


def _import_sightings(
    store: Store,
    tables: Tables,
    batch_label: str,
    staging: DataFrame,
    run_date: datetime.date,
    on_error: str = "quarantine",
    share_occurrences: bool = False,
    export: bool = False,
) -> None:
    existing = ExistingTables(tables.stored_surveys, tables.stored_occurrences)

    def process_batch(batch: Batch) -> None:
        import_args = (
            batch,
            staging,
            tables,
            run_date,
            store.read(LEDGER),
            on_error,
            existing,
        )
        bootstrapped, batch_tables = run_concurrently(
            batch.spark,
            lambda: bootstrap_store(batch, existing),
            lambda: import_sightings(*import_args, share_occurrences=share_occurrences),
        )
        if export:
            previous_tables = read_input_tables(
                bootstrapped.get if bootstrapped else store.read
            )
            updated_tables = {
                name: append_rows(previous_tables[name], new_rows)
                for name, new_rows in read_input_tables(batch_tables.get).items()
            }
            batch.export(
                updated_tables
                | {"occurrence_staging": batch_tables[STAGING].drop("id_counting")}
            )

    store.run(batch_label, process_batch)


def catch_up_store_and_synthesis(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: datetime.date = DEFAULT_RUN_DATE,
    on_error: str = "quarantine",
) -> DataFrame:
    """Process the backlog: resume an interrupted import, then import pending sightings into the same copy of the store.

    The synthesis is seeded with the stored countings, and each step appends its own. Returns the synthesis records with
    their ``origin``. Stored countings are identified by occurrence and position, resumed or imported ones by fid.
    """
    tables = Tables(spark, data_dir)
    store = Store(
        resolve_output_folder(spark, out_dir), "sightings with a whole synthesis"
    )
    batch_label = tables.version(OCCURRENCE_INPUTS)
    existing = ExistingTables(tables.stored_surveys, tables.stored_occurrences)

    def resume_import(batch: Batch) -> None:
        run_concurrently(
            spark,
            lambda: batch.inherit(
                {"synthesis": lambda: build_synthesis(*existing, tables.taxa)}
            ),
            lambda: resume_sightings(
                batch, tables.occurrence_staging, existing, tables.taxa, run_date
            ),
        )

    store.run(f"{batch_label}.resumed", resume_import)
    _import_sightings(
        store, tables, batch_label, store.snapshot(STAGING), run_date, on_error
    )

    synthesis = store.read("synthesis")
    is_stored = F.col(BATCH_COLUMN) == INHERITED_BATCH
    origin_expr = "IF(counting_added, 'resumed', 'imported') AS origin"
    sources = store.read(LEDGER).selectExpr(
        "id_counting", origin_expr, "fid AS source_id", "1 AS source_no"
    )
    stored_source_exprs = (
        "'stored' AS origin",
        "id_occurrence AS source_id",
        "counting_no AS source_no",
    )
    return append_rows(
        synthesis.where(is_stored).selectExpr("*", *stored_source_exprs),
        synthesis.where(~is_stored).join(sources, "id_counting"),
    ).select(
        *(
            "origin",
            "source_id",
            "source_no",
            "id_dataset",
            "date_min",
            "altitude_min",
            "altitude_max",
            "cd_nom",
        ),
        *(
            "nom_cite",
            "count_min",
            "count_max",
            "presence",
            "id_releve",
            "id_occurrence",
            "id_counting",
        ),
    )


def approve_and_reimport(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: datetime.date = DEFAULT_RUN_DATE,
    run_interval: datetime.timedelta = datetime.timedelta(weeks=1),
) -> DataFrame:
    """Run an import, approve the drafts that have no blockers, and import again from the first run's output.

    The second run is dated ``run_interval`` after the first and never adds rows to the first run's surveys.
    Returns the rows imported by either run.
    """
    tables = Tables(spark, data_dir)
    store = Store(resolve_output_folder(spark, out_dir), _SIGHTINGS)
    batch_label = tables.version(OCCURRENCE_INPUTS)

    def find_ready_drafts() -> DataFrame:
        validated = find_draft_blockers(
            tables.occurrence_staging.where(is_draft()), tables
        )
        return materialize(
            validated.where("blocker IS NULL").select("fid", "import_valid")
        )

    approvals, _ = run_concurrently(
        spark,
        find_ready_drafts,
        lambda: _import_sightings(
            store, tables, batch_label, tables.occurrence_staging, run_date
        ),
    )
    approved_staging = update_from(
        store.snapshot(STAGING), approvals, ["fid"], only=is_draft()
    )
    _import_sightings(
        store,
        tables,
        f"{batch_label}.approved",
        approved_staging,
        run_date + run_interval,
    )
    return store.read(LEDGER).selectExpr(
        "fid",
        f"{BATCH_COLUMN} AS run_no",
        "date_import",
        "survey_fid",
        "survey_rows",
        "id_releve",
        "id_occurrence",
    )


def resume_occurrence_import(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: datetime.date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Resume an import that left staging and the stored tables partially written.

    Missing links are recovered from the stored JSON, and only missing observers, occurrences and countings
    are inserted. Rows without a stored survey stay pending. Returns what was found and inserted for each row.
    """
    tables = Tables(spark, data_dir)
    store = Store(resolve_output_folder(spark, out_dir), _SIGHTINGS)
    batch_label = tables.version(SIGHTING_STORE_TABLES)
    existing = ExistingTables(tables.stored_surveys, tables.stored_occurrences)
    store.run(
        f"{batch_label}.resumed",
        lambda batch: resume_sightings(
            batch, tables.occurrence_staging, existing, tables.taxa, run_date
        ),
    )
    return (
        store.read(LEDGER)
        .where("observers_missing IS NOT NULL")
        .select(
            "fid",
            "id_releve",
            "stored_occurrence",
            "id_occurrence",
            "counting_added",
            "observers_missing",
            "date_import",
        )
    )


def import_site_inventory(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: datetime.date = DEFAULT_RUN_DATE,
    on_error: str = "quarantine",
) -> DataFrame:
    """Import manually entered species lists as surveys that cover their dataset's site.

    Returns each distinct line's ids and status, which is either ``imported`` or the reason it was not imported.
    """
    tables = Tables(spark, data_dir)
    store = Store(resolve_output_folder(spark, out_dir), "species lists")
    batch_label = tables.version(INVENTORY_INPUTS)
    store.run(
        batch_label,
        lambda batch: import_inventory(
            batch, tables.inventory_sheets, tables, run_date, on_error
        ),
    )
    return get_import_outcomes(store, LINE_KEY).select(
        *LINE_KEY,
        "status",
        "id_dataset",
        "id_area",
        "cd_nom",
        "count_min",
        "count_max",
        "altitude_min",
        "altitude_max",
        "survey_lines",
        "id_releve",
        "id_occurrence",
    )


def import_transects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    on_error: str = "quarantine",
    protocol: Protocol = BUTTERFLY_TRANSECTS,
) -> DataFrame:
    """Import transect counts into a dedicated store, ignoring any existing ids in staging.

    Returns each row's status and, if imported, its site group, site, visit and observation.
    """
    return get_import_outcomes(
        _import_transects(spark, data_dir, out_dir, on_error, protocol)
    ).select(
        "fid",
        "status",
        "sites_group_name",
        "site_fid",
        "visit_fid",
        "id_digitiser",
        "id_dataset",
        "id_module",
        *_NEW_ID_COLUMNS,
    )


def _import_transects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    on_error: str,
    protocol: Protocol,
) -> Store:
    tables = Tables(spark, data_dir)
    store = Store(
        resolve_output_folder(spark, out_dir), f"transects by {protocol.to_json()}"
    )
    batch_label = tables.version(TRANSECT_INPUTS)
    staging = conform_to_schema(
        tables.transect_staging.drop(*_NEW_ID_COLUMNS), TRANSECT_STAGING
    )
    store.run(
        batch_label,
        lambda batch: TransectImport(batch, tables, protocol).run(
            staging, on_error, staging
        ),
    )
    return store


def import_custom_protocol(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    on_error: str = "quarantine",
    protocol: Protocol | None = None,
) -> DataFrame:
    """Import transect rows using the given protocol, defaulting to the example in ``team_walks.json``.

    Returns each row's status and ids, and the JSON stored for its site, visit, observation and detail.
    """
    protocol = protocol or Protocol.from_json(EXAMPLE_PROTOCOL.read_text("utf-8"))
    store = _import_transects(spark, data_dir, out_dir, on_error, protocol)
    outcomes = get_import_outcomes(store).select(
        "fid",
        "status",
        "sites_group_name",
        "id_module",
        "id_dataset",
        "id_digitiser",
        *_NEW_ID_COLUMNS,
    )
    return _with_stored_json(outcomes, store, bool(protocol.detail_fields))


def _with_stored_json(
    outcomes: DataFrame, store: Store, has_details: bool
) -> DataFrame:
    """Join the stored JSON onto the import outcomes.

    Site and visit JSON is large and shared by many rows, so it is joined last to avoid shuffling a copy per row.
    """

    def read_complements(entity_type: str) -> DataFrame:
        id_column = MONITORING_IDS[entity_type]
        return store.current(f"{entity_type}_complements", [id_column]).selectExpr(
            id_column, f"data AS {entity_type}_data"
        )

    added_columns = ["site_data", "visit_data", "observation_data"]
    enriched = attach(outcomes, read_complements("observation"), "id_observation")
    if has_details:
        details = store.read("observation_details").selectExpr(
            "id_observation", "id_observation_detail", "data AS detail_data"
        )
        enriched = attach(enriched, details, "id_observation", like=outcomes)
        added_columns += details.columns[1:]
    site_key = MONITORING_IDS["site"]
    visit_key = MONITORING_IDS["visit"]
    visits = attach(
        materialize(outcomes.select(site_key, visit_key).distinct()),
        read_complements("site"),
        site_key,
        spread_by=visit_key,
    )
    visits = attach(
        visits, read_complements("visit"), visit_key, spread_by=visit_key
    ).hint("merge")
    return salted_join(enriched, visits, [site_key, visit_key], like=outcomes).select(
        *outcomes.columns, *added_columns
    )


def merge_transects_into_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    on_error: str = "quarantine",
    protocol: Protocol = BUTTERFLY_TRANSECTS,
) -> DataFrame:
    """Merge transect rows without an observation id into a copy of the stored entities, reusing matching entities.

    Returns, per accepted row and level, the previously stored id (if any) and the id after the merge.
    """
    store = _merge_transects(
        spark, data_dir, out_dir, on_error, protocol, shared_sites=False
    )
    return store.read(LEDGER).select("fid", *_STORED_ID_COLUMNS, *_NEW_ID_COLUMNS)


def import_transects_newer_layout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    on_error: str = "quarantine",
    protocol: Protocol = BUTTERFLY_TRANSECTS,
) -> DataFrame:
    """Merge transect rows into the newer schema, in which protocols share sites and site groups.

    Modules and site types move to link tables, including those of stored entities. A site that already exists
    under another protocol is linked to this one rather than duplicated. Returns each row's status and ids,
    and its site's modules and types after the merge.
    """
    store = _merge_transects(
        spark, data_dir, out_dir, on_error, protocol, shared_sites=True
    )
    outcomes = get_import_outcomes(store)
    for table, column in (
        ("site_modules", "id_module"),
        ("site_types", "id_type_site"),
    ):
        links = (
            store.read(table)
            .groupBy("id_base_site")
            .agg(F.sort_array(F.collect_set(column)).alias(table))
        )
        outcomes = attach(outcomes, links, "id_base_site")
    return outcomes.select(
        "fid",
        "status",
        *_STORED_ID_COLUMNS,
        *_NEW_ID_COLUMNS,
        "site_modules",
        "site_types",
    )


def _merge_transects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    on_error: str,
    protocol: Protocol,
    shared_sites: bool,
) -> Store:
    purpose = f"transects merged into {'shared' if shared_sites else 'own'} sites by {protocol.to_json()}"
    tables = Tables(spark, data_dir)
    store = Store(resolve_output_folder(spark, out_dir), purpose)

    def process_batch(batch: Batch) -> None:
        importer = TransectImport(
            batch, tables, protocol, tables.stored_monitoring, shared_sites
        )
        importer.run(
            tables.transect_staging.where("id_observation IS NULL"),
            on_error,
            tables.transect_staging,
        )

    store.run(tables.version([*TRANSECT_INPUTS, "stored_monitoring"]), process_batch)
    return store
