"""Jobs that resolve free-text labels to ids and publish data-entry picklists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.functions.workflow import is_imported
from fieldledger.operators import taxonomy
from fieldledger.operators.lists import build_entry_picklists
from fieldledger.operators.people import resolve_person_names
from fieldledger.operators.sheets import (
    LINE_KEY,
    TERM_LABEL_COLUMNS,
    deduplicate_lines,
    resolve_labels,
)
from fieldledger.operators.updates import append_rows, conform_to_schema, update_from
from fieldledger.operators.vocabulary import active_terms, get_term_defaults
from fieldledger.schemas import PERSONS
from fieldledger.sources.files import export_csv
from fieldledger.sources.scratch import materialize, resolve_output_folder
from fieldledger.sources.tables import Tables


def crosswalk_taxa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each species-list line to a taxon by entered id, checklist name or valid name, keeping unmatched lines."""
    tables = Tables(spark, data_dir)
    matched = taxonomy.crosswalk_taxa(
        deduplicate_lines(tables.inventory_sheets), tables.taxa
    )
    return matched.select(*LINE_KEY, "cd_nom", "matched_by", "n_candidates")


def fill_taxa_from_cited_names(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write staging with missing taxon ids filled from the cited names, for the rows that aren't imported yet.

    Existing ids are never overwritten. Rows still missing an id are listed in ``without_taxon``. Returns each row's match.
    """
    tables = Tables(spark, data_dir)
    staging = tables.occurrence_staging
    cited_taxa = taxonomy.match_cited_taxa(
        staging.where(~is_imported()).select("fid", "cd_nom", "nom_cite"), tables.taxa
    )
    cited_taxa = cited_taxa.withColumn(
        "filled", F.expr("cd_nom IS NULL AND cited_cd_nom IS NOT NULL")
    )
    matches = materialize(
        cited_taxa.withColumn("cd_nom", F.coalesce("cd_nom", "cited_cd_nom"))
    )
    updated_staging = update_from(
        staging,
        matches.where("filled").select("fid", "cd_nom"),
        ["fid"],
        only=F.isnull("cd_nom"),
    )
    resolve_output_folder(spark, out_dir).write_tables(
        {
            "occurrence_staging": updated_staging,
            "without_taxon": matches.where("cd_nom IS NULL").select("fid", "nom_cite"),
        }
    )
    return matches.select(
        "fid", "cd_nom", "filled", "cited_cd_nom", "matched_by", "n_candidates"
    )


def register_unknown_observers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the persons table, appending unknown people named in transect rows and species lists.

    New people are active contributors. Returns the mapping from entered names to people, which is also written for review.
    """
    tables = Tables(spark, data_dir)
    output_folder = resolve_output_folder(spark, out_dir)
    labels_expr = "explode(array_append(split(coalesce(observer_labels, ''), ';'), digitiser_label)) AS typed_name"
    lines = deduplicate_lines(
        tables.inventory_sheets.select(*LINE_KEY, "observer_labels", "digitiser_label")
    )
    raw_names = append_rows(
        tables.transect_staging.selectExpr("determiner AS typed_name"),
        lines.selectExpr(labels_expr),
    )
    name_mapping = output_folder.table("typed_names").write(
        resolve_person_names(raw_names, tables.persons)
    )
    default_flags = {"contributor": True, "active": True, "withdrawn": False}
    new_persons = conform_to_schema(
        name_mapping.where("outcome = 'added'"), PERSONS, default_flags
    )
    output_folder.table("persons").write(
        append_rows(tables.persons, new_persons.distinct())
    )
    return name_mapping


def resolve_sheet_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the dataset, person and term labels on each species-list line to ids."""
    tables = Tables(spark, data_dir)
    resolved = resolve_labels(
        deduplicate_lines(tables.inventory_sheets),
        tables,
        get_term_defaults(tables.terms),
    )
    return resolved.select(
        *LINE_KEY,
        "id_dataset",
        "id_digitiser",
        "observers",
        "n_unknown_observers",
        *TERM_LABEL_COLUMNS,
    )


def suggest_taxa_for_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest known name for each entered taxon name that is not in the checklist."""
    tables = Tables(spark, data_dir)
    return taxonomy.suggest_taxa(
        deduplicate_lines(tables.inventory_sheets), tables.taxa
    )


def export_entry_picklists(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the entry workbook's picklists as CSV, one folder each under ``current``, replacing any previous export."""
    picklists = build_entry_picklists(Tables(spark, data_dir))
    export_csv(picklists, resolve_output_folder(spark, out_dir))
    return append_rows(
        *(
            picklist.select(F.lit(name).alias("list_name"), "*")
            for name, picklist in picklists.items()
        )
    )


def publish_active_terms(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    view: str = "active_terms",
) -> DataFrame:
    """Publish the active terms, with their type and applicable taxa, as a view for data-entry forms.

    Each run writes a new snapshot and points the view at it. The view is registered in the catalog, so other sessions see it.
    """
    snapshot = (resolve_output_folder(spark, out_dir) / "active_terms").next_run()
    snapshot.write_once(lambda: active_terms(Tables(spark, data_dir).terms))
    location = snapshot.uri.replace("`", "``")
    order_by = "mnemo_type NULLS LAST, mnemonique NULLS LAST, id_nomenclature"
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.`{location}` ORDER BY {order_by}"
    )
    return spark.table(view)
