"""Jobs that validate the staging tables against their constraints before import."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldledger.functions.workflow import is_draft, is_imported
from fieldledger.operators import validation
from fieldledger.operators.updates import update_from
from fieldledger.operators.vocabulary import find_invalid_terms
from fieldledger.sources.scratch import materialize, resolve_output_folder
from fieldledger.sources.tables import Tables


def validate_occurrence_staging(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write clean and quarantined sightings to separate tables, and return all rule violations.

    The rules cover required values, ranges, foreign keys, term types, lengths and coordinates.
    """
    tables = Tables(spark, data_dir)
    return _write_clean_and_quarantined(
        validation.validate_sightings(tables.occurrence_staging, tables), out_dir
    )


def validate_transect_staging(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write clean and quarantined transect rows to separate tables, and return all rule violations.

    A valid row has a site name, a visit time, labels within the length limit, and a LineString or null geometry.
    """
    return _write_clean_and_quarantined(
        validation.validate_transects(Tables(spark, data_dir).transect_staging), out_dir
    )


def _write_clean_and_quarantined(
    validated: DataFrame, out_dir: str | None
) -> DataFrame:
    """Write both tables in a single pass with the same schema; ``reasons`` is empty for clean rows."""
    classified = validated.selectExpr(
        "*", "IF(size(reasons) = 0, 'clean', 'quarantine') AS verdict"
    )
    tables = resolve_output_folder(validated.sparkSession, out_dir).write_apart(
        classified, "verdict", ["clean", "quarantine"]
    )
    return validation.explode_violations(tables["quarantine"])


def check_source_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records with a missing or duplicate source key, to avoid importing a delivery twice."""
    return validation.find_invalid_source_keys(
        Tables(spark, data_dir).occurrence_staging
    )


def check_term_scopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the terms on rows not yet imported that are inactive or out of scope for the row's taxon."""
    tables = Tables(spark, data_dir)
    return find_invalid_terms(
        tables.occurrence_staging.where(~is_imported()), tables.terms, tables.taxa
    )


def mark_rows_ready(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write staging with complete drafts marked ready for import, and return each draft with its blocker, if any."""
    tables = Tables(spark, data_dir)
    staging = tables.occurrence_staging
    draft_statuses = materialize(
        validation.find_draft_blockers(staging.where(is_draft()), tables)
    )
    updated_staging = update_from(
        staging, draft_statuses.drop("blocker"), ["fid"], only=is_draft()
    )
    resolve_output_folder(spark, out_dir).table("occurrence_staging").write(
        updated_staging
    )
    return draft_statuses
