"""Maintenance jobs for staging, the store and the synthesis table, run between imports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.functions.workflow import is_imported, needs_survey
from fieldledger.imports.ledger import unseen
from fieldledger.operators import synthesis, upkeep
from fieldledger.operators.joins import attach
from fieldledger.operators.spatial.duplicates import cluster_duplicates
from fieldledger.sources.folders import run_concurrently
from fieldledger.sources.scratch import materialize, resolve_output_folder
from fieldledger.sources.store import Batch, Store
from fieldledger.sources.tables import Tables


def refresh_synthesis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the synthesis table in ``out_dir`` from the store, writing only changed records."""
    tables = Tables(spark, data_dir)
    store = Store(resolve_output_folder(spark, out_dir))
    input_version = tables.version(["stored_surveys", "stored_occurrences", "taxa"])
    store.run(
        input_version, lambda batch: update_synthesis(batch, tables), recurring=True
    )
    records = store.current("synthesis", synthesis.RECORD_KEY).where("NOT removed")
    return records.select(
        *synthesis.RECORD_KEY,
        "id_counting",
        *synthesis.INHERITED_SURVEY_COLUMNS,
        "cd_nom",
        "nom_cite",
        "nom_valide",
        "count_min",
        "count_max",
        "presence",
        "extra_keys",
    )


def update_synthesis(batch: Batch, tables: Tables) -> None:
    """Compute the changes to the synthesis table and append them in the given batch."""
    source_tables = tables.stored_surveys, tables.stored_occurrences, tables.taxa
    existing = batch.store.current("synthesis", synthesis.RECORD_KEY)
    batch.append(
        "synthesis",
        lambda: synthesis.compute_synthesis_changes(*source_tables, existing),
    )


def upsert_redelivered_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert a delivery of staging rows into ``current_rows`` in ``out_dir``, keeping one row per source record.

    Previously merged rows are skipped, so deliveries may overlap and arrive out of order.
    """
    tables = Tables(spark, data_dir)
    store = Store(resolve_output_folder(spark, out_dir))
    store.run(
        tables.version(["occurrence_staging"]),
        lambda batch: merge_delivery(batch, tables.occurrence_staging),
    )
    return store.current("current_rows", [upkeep.RECORD_KEY]).select(
        "fid",
        "source_import",
        "id_import",
        "date_maj",
        "cd_nom",
        "count_min",
        "count_max",
        "n_versions",
        "already_imported",
    )


def merge_delivery(batch: Batch, delivery: DataFrame) -> None:
    """Upsert a delivery's new rows into ``current_rows`` in the given batch, and record their fids as merged."""
    new_rows = unseen(delivery, batch.store.read("merged_rows"))
    merged = upkeep.merge_delivery(
        new_rows, batch.store.current("current_rows", [upkeep.RECORD_KEY])
    )
    batch.append_all(
        {"current_rows": lambda: merged, "merged_rows": lambda: new_rows.select("fid")}
    )


def rollback_import_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Roll back the latest import: write the store without its records, and staging with its rows reset to pending.

    Each ``out_dir`` holds a single rollback. The rollback plan is saved there first, so a restart resumes the
    same rollback even if the input has since been replaced. Returns the applied plan.
    """
    tables = Tables(spark, data_dir)
    store = Store(resolve_output_folder(spark, out_dir))

    def write_batch(batch: Batch) -> None:
        staging = tables.occurrence_staging
        surveys = tables.stored_surveys
        occurrences = tables.stored_occurrences
        plan = batch.append(
            "undone", lambda: upkeep.plan_rollback(staging, surveys, occurrences)
        )
        batch.append_all(
            {
                "stored_surveys": lambda: upkeep.remove_rolled_back_entities(
                    surveys, plan, "survey", "id_releve"
                ),
                "stored_occurrences": lambda: upkeep.remove_rolled_back_entities(
                    occurrences, plan, "occurrence", "id_occurrence"
                ),
                "occurrence_staging": lambda: upkeep.reset_rolled_back_rows(
                    staging, plan
                ),
            }
        )

    store.run("rollback", write_batch)
    return store.snapshot("undone")


def reconcile_staging_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every row marked as imported is in the store exactly once, complete and unchanged."""
    tables = Tables(spark, data_dir)
    return upkeep.reconcile(
        tables.occurrence_staging.where(is_imported()),
        tables.stored_surveys,
        tables.stored_occurrences,
    )


def merge_lookalike_surveys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the store with duplicate surveys merged into the first of each group, and return every survey involved."""
    tables = Tables(spark, data_dir)
    out = resolve_output_folder(spark, out_dir)
    surveys = tables.stored_surveys
    occurrences = tables.stored_occurrences
    duplicates = upkeep.find_duplicate_surveys(surveys)
    observers, lineage, _ = run_concurrently(
        spark,
        lambda: materialize(upkeep.merge_duplicate_observers(surveys, duplicates)),
        lambda: out.table("merged_lineage").write(
            upkeep.merge_duplicate_lineage(surveys, duplicates)
        ),
        lambda: out.table("stored_occurrences").write(
            upkeep.reassign_occurrences(occurrences, duplicates)
        ),
    )
    out.table("stored_surveys").write(
        upkeep.merge_surveys(surveys, duplicates, observers, lineage)
    )

    occurrence_counts = occurrences.groupBy("id_releve").agg(
        F.count("*").alias("n_occurrences")
    )
    report = attach(
        duplicates,
        observers.withColumnRenamed("id_releve", "kept_releve"),
        "kept_releve",
        spread_by="id_releve",
    )
    return report.join(occurrence_counts, "id_releve", "left").selectExpr(
        "id_releve",
        "kept_releve",
        "group_size",
        "IF(id_releve = kept_releve, 0, coalesce(n_occurrences, 0)) AS occurrences_moved",
        "coalesce(observers, array()) AS observers",
    )


def match_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List late-arriving pending sightings that match a stored survey and would create a duplicate of it."""
    tables = Tables(spark, data_dir)
    return upkeep.match_late_rows(
        tables.occurrence_staging.where(needs_survey()), tables.stored_surveys
    )


def cluster_duplicate_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sightings of the same taxon and day recorded by different people within 50 metres of each other."""
    return cluster_duplicates(Tables(spark, data_dir).occurrence_staging)
