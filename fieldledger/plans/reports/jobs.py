"""Read-only reporting jobs for staging and the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldledger.functions.workflow import is_pending, needs_survey
from fieldledger.operators import reports
from fieldledger.sources.tables import Tables


def unlinked_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sightings not yet linked to an occurrence, with their workflow state and map position."""
    return reports.build_unlinked_worklist(Tables(spark, data_dir).occurrence_staging)


def import_progress_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize progress from draft to imported by delivery and dataset."""
    return reports.summarize_import_progress(Tables(spark, data_dir).occurrence_staging)


def dataset_species_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each dataset's species list from the store, skipping surveys excluded from statistics."""
    tables = Tables(spark, data_dir)
    return reports.build_species_lists(
        tables.stored_surveys, tables.stored_occurrences, tables.taxa, tables.terms
    )


def flag_new_taxon_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag for review the 10 km grid cells where pending sightings would be a taxon's first record."""
    tables = Tables(spark, data_dir)
    pending = tables.occurrence_staging.where(is_pending())
    return reports.find_new_taxon_cells(
        pending, tables.stored_surveys, tables.stored_occurrences
    )


def transect_abundance_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute individuals per visit by transect, taxon and year, zero-filling years when the taxon was not recorded."""
    return reports.compute_abundance_index(Tables(spark, data_dir).transect_staging)


def estimate_import_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cheap estimate of the number of surveys, terrain lookups and taxa in each dataset's import."""
    return reports.estimate_import_size(
        Tables(spark, data_dir).occurrence_staging.where(needs_survey())
    )


def approx_count_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each taxon's typical count and outlier threshold, to help detect data entry errors."""
    return reports.estimate_count_thresholds(Tables(spark, data_dir).occurrence_staging)


def sample_rows_for_review(
    spark: SparkSession, data_dir: str, per_dataset: int = 20, seed: int = 0
) -> DataFrame:
    """Draw an unbiased, reproducible sample of each dataset's drafts, as there are too many to review manually."""
    return reports.sample_drafts(
        Tables(spark, data_dir).occurrence_staging, per_dataset, seed
    )
