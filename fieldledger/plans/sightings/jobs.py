"""Standalone jobs for the individual steps of a sighting import. None of them validates its input rows."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.functions.projection import reproject_to_wgs84
from fieldledger.functions.text import join_sorted_labels
from fieldledger.functions.workflow import is_pending, needs_survey
from fieldledger.imports.ledger import DEFAULT_RUN_DATE
from fieldledger.operators import sightings
from fieldledger.operators.joins import attach
from fieldledger.operators.numbering import get_max_id
from fieldledger.operators.people import resolve_team_names, with_team
from fieldledger.operators.spatial.terrain import fill_point_altitude
from fieldledger.operators.updates import find_new_rows
from fieldledger.schemas import COUNTING_FIELDS, OCCURRENCE_FIELDS
from fieldledger.sources.folders import run_concurrently
from fieldledger.sources.scratch import materialize, resolve_output_folder
from fieldledger.sources.store import BATCH_COLUMN, INHERITED_BATCH, Batch, Store
from fieldledger.sources.tables import Tables


def observer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each pending sighting's observer ids to names, and count the ids that have no name."""
    tables = Tables(spark, data_dir)
    pending = tables.occurrence_staging.where(is_pending())
    return with_team(pending, resolve_team_names(pending, tables.persons)).select(
        "fid",
        join_sorted_labels("names").alias("names"),
        F.expr("bigint(size(team)) AS n_ids"),
        "n_unnamed",
    )


def preview_pending_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview pending sightings with the import's defaults filled in: end date, hours, observers, taxon name, etc."""
    tables = Tables(spark, data_dir)
    pending = tables.occurrence_staging.where(is_pending())
    rows = sightings.fill_occurrence_defaults(
        with_team(pending, resolve_team_names(pending, tables.persons)), tables.taxa
    )
    return sightings.split_date_hours(fill_point_altitude(rows)).select(
        "fid",
        "date_min",
        "date_max",
        "hour_min",
        "hour_max",
        sightings.observers_text(),
        "altitude_min",
        "altitude_max",
        "nom_cite",
        "meta_v_taxref",
        sightings.presence_label().alias("presence"),
    )


def build_surveys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group pending sightings that have no survey into surveys by place, time, team and method, and assign ids."""
    tables = Tables(spark, data_dir)
    max_id = get_max_id(tables.stored_surveys, "id_releve")
    surveys = sightings.build_surveys(
        tables.occurrence_staging.where(needs_survey()), tables.persons, max_id
    )
    records = sightings.to_survey_records(surveys).withColumn(
        "geom_4326", reproject_to_wgs84("geom_local")
    )
    resolve_output_folder(spark, out_dir).table("surveys").write(records)
    return surveys.select(
        "survey_fid",
        "id_releve",
        "id_dataset",
        "id_digitiser",
        "observers_txt",
        "date_min",
        "date_max",
        "hour_min",
        "hour_max",
        "place_name",
        "cd_hab",
        "altitude_min",
        "altitude_max",
        "fids",
    )


def merge_survey_observers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert the survey-observer pairs of pending, linked sightings, skipping pairs that are already stored."""
    tables = Tables(spark, data_dir)
    store = Store(resolve_output_folder(spark, out_dir))
    table_name = "survey_observers"

    def write_batch(batch: Batch) -> None:
        stored = (
            store.read(table_name)
            if store.last_batch
            else sightings.explode_observers(tables.stored_surveys)
        )
        incoming = sightings.survey_observers(
            tables.occurrence_staging.where(is_pending())
        )
        run_concurrently(
            spark,
            lambda: batch.inherit({table_name: lambda: stored}),
            lambda: batch.append(
                table_name, lambda: find_new_rows(incoming, stored, incoming.columns)
            ),
        )

    store.run(tables.version(["occurrence_staging", "stored_surveys"]), write_batch)
    return store.read(table_name).selectExpr(
        "id_releve", "id_role", f"{BATCH_COLUMN} != {INHERITED_BATCH} AS added"
    )


def build_occurrences(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    taxonomy_version: int = sightings.TAXONOMY_VERSION,
) -> DataFrame:
    """Create an occurrence with a new id for each pending sighting that has none."""
    tables = Tables(spark, data_dir)
    unlinked = tables.occurrence_staging.where(is_pending() & F.isnull("id_occurrence"))
    max_id = get_max_id(tables.stored_occurrences, "id_occurrence")
    occurrences = sightings.build_occurrences(
        unlinked, tables.taxa, max_id, taxonomy_version
    )
    resolve_output_folder(spark, out_dir).table("occurrences").write(
        sightings.occurrence_records(occurrences)
    )
    return occurrences


def build_countings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: datetime.date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Create a counting for each pending sighting whose occurrence has none, then mark linked rows as imported."""
    tables = Tables(spark, data_dir)
    out = resolve_output_folder(spark, out_dir)
    linked = tables.occurrence_staging.where(
        is_pending() & F.isnotnull("id_occurrence")
    )
    counted_ids = tables.stored_occurrences.where("size(countings) > 0").select(
        "id_occurrence"
    )
    uncounted = attach(
        linked.select("fid", "id_occurrence", *COUNTING_FIELDS, "presence"),
        counted_ids,
        "id_occurrence",
        "left_anti",
    )
    max_id = get_max_id(
        sightings.explode_countings(tables.stored_occurrences), "id_counting"
    )
    countings = sightings.number_countings(uncounted, max_id)
    out.table("countings").write(sightings.to_counting_records(countings))
    out.table("occurrence_staging").write(
        sightings.fill_import_date(tables.occurrence_staging, run_date)
    )
    return countings.select(
        "fid",
        "id_counting",
        "id_occurrence",
        *COUNTING_FIELDS,
        sightings.presence_label().alias("presence"),
    )


def build_grouped_occurrences(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group a survey's sightings that differ only in their counts into one occurrence, with a counting per sighting."""
    tables = Tables(spark, data_dir)
    keyed = sightings.with_occurrence_key(
        tables.occurrence_staging.where(needs_survey()), tables.persons, tables.taxa
    )
    counting_columns = ["fid", "occurrence_key", "presence", *COUNTING_FIELDS]
    keyed = materialize(
        keyed.selectExpr(*counting_columns, "survey_key", *OCCURRENCE_FIELDS)
    )
    occurrences = sightings.build_grouped_occurrences(keyed)
    linked = attach(
        keyed.select(*counting_columns),
        occurrences.select("occurrence_key", "id_occurrence"),
        "occurrence_key",
    )
    resolve_output_folder(spark, out_dir).write_tables(
        {
            "occurrences": occurrences.selectExpr(
                "id_occurrence", "survey_fid", *OCCURRENCE_FIELDS, "fids"
            ),
            "countings": sightings.to_counting_records(
                sightings.number_countings(linked.drop("occurrence_key"), 0)
            ),
        }
    )
    return occurrences.select(
        "occurrence_fid",
        "survey_fid",
        "cd_nom",
        "nom_cite",
        "n_countings",
        "total_min",
        "total_max",
        "fids",
    )
