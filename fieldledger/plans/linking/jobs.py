"""Jobs that backfill staging with the ids of stored entities and remove the lineage metadata used to link them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.operators import lineage, monitoring_links
from fieldledger.operators.protocol import BUTTERFLY_TRANSECTS, Protocol
from fieldledger.operators.updates import append_rows
from fieldledger.schemas import INPUT_TABLES
from fieldledger.sources.scratch import materialize, resolve_output_folder
from fieldledger.sources.tables import Tables

# The value of meta_device_entry on surveys imported from staging.
STAGING_DEVICE = "qgis"


def _write_table(linked: DataFrame, out_dir: str | None, table_name: str) -> None:
    resolve_output_folder(linked.sparkSession, out_dir).table(table_name).write(
        linked.selectExpr(*INPUT_TABLES[table_name])
    )


def link_survey_ids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    device: str | None = STAGING_DEVICE,
) -> DataFrame:
    """Backfill missing survey ids in staging from stored survey lineage; ``device=None`` disables the device filter."""
    tables = Tables(spark, data_dir)
    linked = lineage.link_survey_ids(
        tables.occurrence_staging, tables.stored_surveys, device
    )
    _write_table(linked, out_dir, "occurrence_staging")
    return linked.select("fid", "id_releve", "n_claims", "newly_linked")


def link_occurrence_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill missing occurrence ids in staging from stored occurrence lineage."""
    tables = Tables(spark, data_dir)
    linked = lineage.link_occurrence_ids(
        tables.occurrence_staging, tables.stored_occurrences
    )
    _write_table(linked, out_dir, "occurrence_staging")
    return linked.select("fid", "id_occurrence", "n_claims", "newly_linked")


def strip_lineage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the stored surveys and occurrences without import ids in their JSON, preserving user-defined fields."""
    tables = Tables(spark, data_dir)
    entity_by_table = {
        "stored_surveys": ("survey", "id_releve"),
        "stored_occurrences": ("occurrence", "id_occurrence"),
    }
    stripped = {
        name: lineage.strip_lineage(getattr(tables, name)) for name in entity_by_table
    }
    resolve_output_folder(spark, out_dir).write_tables(
        {name: table.drop("stripped", "kept_keys") for name, table in stripped.items()}
    )
    reports = (
        stripped[name].select(
            F.lit(entity_type).alias("kind"),
            F.col(id_column).alias("entity_id"),
            "stripped",
            lineage.format_key_list(F.col("kept_keys")).alias("kept_keys"),
            "additional_fields",
        )
        for name, (entity_type, id_column) in entity_by_table.items()
    )
    return append_rows(*reports)


def link_site_group_ids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    protocol: Protocol = BUTTERFLY_TRANSECTS,
) -> DataFrame:
    """Link transect rows to the stored site group whose code equals their name prefix or, as a fallback, contains it."""
    tables = Tables(spark, data_dir)
    linked = monitoring_links.link_site_group_ids(
        tables.transect_staging, tables.stored_monitoring, protocol
    )
    _write_table(linked, out_dir, "transect_staging")
    return linked.select("fid", "id_sites_group", "match_kind", "n_matches")


def link_site_ids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    protocol: Protocol = BUTTERFLY_TRANSECTS,
) -> DataFrame:
    """Link transect rows to stored sites by name, and report which site also matches the protocol's site type."""
    tables = Tables(spark, data_dir)
    linked = monitoring_links.link_site_ids(
        tables.transect_staging, tables.stored_monitoring, tables.terms, protocol
    )
    _write_table(linked, out_dir, "transect_staging")
    return linked.select("fid", "id_base_site", "typed_site", "n_matches")


def link_visit_ids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    protocol: Protocol = BUTTERFLY_TRANSECTS,
) -> DataFrame:
    """Link transect rows to the protocol's stored visits by site and calendar day."""
    tables = Tables(spark, data_dir)
    linked = monitoring_links.link_visit_ids(
        tables.transect_staging, tables.stored_monitoring, tables.registers, protocol
    )
    _write_table(linked, out_dir, "transect_staging")
    return linked.select("fid", "id_base_visit", "n_matches", "changed")


def link_observation_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Link transect rows to stored observations by visit and taxon, and flag rows linked to the same observation."""
    tables = Tables(spark, data_dir)
    linked = monitoring_links.link_observation_ids(
        tables.transect_staging, tables.stored_monitoring
    )
    _write_table(linked, out_dir, "transect_staging")
    return monitoring_links.flag_shared_observations(
        linked.select("fid", "id_observation", "n_matches")
    )


def link_ids_from_comments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recover links from the tags embedded in stored comments, then remove the tags.

    The tags are the only record of the links, so staging must be written before the cleaned store.
    """
    tables = Tables(spark, data_dir)
    output_folder = resolve_output_folder(spark, out_dir)
    links = materialize(
        monitoring_links.extract_comment_links(
            tables.transect_staging, tables.stored_monitoring
        )
    )
    output_folder.table("transect_staging").write(
        monitoring_links.apply_comment_links(tables.transect_staging, links)
    )
    output_folder.table("stored_monitoring").write(
        monitoring_links.remove_tags(tables.stored_monitoring)
    )
    return links
