"""Table definitions for a monitoring store, in both the default and the shared-sites layout."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from fieldledger.functions.projection import reproject_to_wgs84
from fieldledger.operators.monitoring import site_key
from fieldledger.operators.monitoring_links import filter_entities_by_kind
from fieldledger.operators.protocol import Protocol
from fieldledger.schemas import MONITORING_IDS


class HierarchyLevel(NamedTuple):
    """One level of the hierarchy: its table, its join key, and the sort order used to assign new ids."""

    kind: str
    table: str
    key: str
    order: tuple[str, ...]

    @property
    def id(self) -> str:
        return MONITORING_IDS[self.kind]

    @property
    def stored_id(self) -> str:
        """Name of the column that holds the entity's id if it already exists in the store."""
        return f"stored_{self.kind}"


GROUP = HierarchyLevel("group", "site_groups", "sites_group_name", ("group_fid",))
SITE = HierarchyLevel("site", "sites", "site_key", ("site_fid",))
VISIT = HierarchyLevel("visit", "visits", "visit_key", ("visit_fid",))
OBSERVATION = HierarchyLevel(
    "observation", "observations", "fid", ("nom_complet", "fid")
)
LEVELS = (GROUP, SITE, VISIT, OBSERVATION)

# When protocols share sites, these column pairs are normalized into separate link tables.
LINK_TABLES = {
    "site_group_modules": (GROUP, "id_sites_group", "id_module"),
    "site_modules": (SITE, "id_base_site", "id_module"),
    "site_types": (SITE, "id_base_site", "id_type_site"),
    "module_site_types": (SITE, "id_module", "id_type_site"),
}


def drop_link_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Drop the columns of an entity table that are stored in the ``LINK_TABLES`` instead."""
    return (
        df.drop("id_module", "id_type_site")
        if table_name in (GROUP.table, SITE.table)
        else df
    )


def build_link_table(table_name: str, entity_tables: dict[str, DataFrame]) -> DataFrame:
    """Build one of the ``LINK_TABLES`` from entity tables in the default layout."""
    level, *key_cols = LINK_TABLES[table_name]
    return entity_tables[level.table].select(*key_cols).dropna().distinct()


def split_by_entity_type(
    existing_df: DataFrame, protocol: Protocol
) -> dict[str, DataFrame]:
    """Split a table of mixed entity types into the store's four entity tables."""
    sites = filter_entities_by_kind(existing_df, SITE.kind).withColumns(
        {
            "geom_4326": reproject_to_wgs84("geom_local"),
            SITE.key: site_key("entity_name"),
        }
    )
    return {
        GROUP.table: filter_entities_by_kind(existing_df, GROUP.kind).selectExpr(
            "entity_id AS id_sites_group",
            "entity_name AS sites_group_name",
            "entity_code AS sites_group_code",
            "id_module",
            "comments",
        ),
        SITE.table: sites.selectExpr(
            "entity_id AS id_base_site",
            "entity_name AS base_site_name",
            "entity_code AS base_site_code",
            "id_type_site",
            "id_module",
            "geom_local",
            "geom_4326",
            "comments",
            "parent_id AS id_sites_group",
            SITE.key,
        ),
        VISIT.table: filter_entities_by_kind(existing_df, VISIT.kind).selectExpr(
            "entity_id AS id_base_visit",
            "visit_date_min",
            "CAST(NULL AS timestamp_ntz) AS visit_start",
            "id_digitiser",
            "id_module",
            "id_dataset",
            *(f"bigint(NULL) AS {name}" for name in protocol.visit_terms),
            "comments",
            "parent_id AS id_base_site",
            "binary(NULL) AS visit_key",
        ),
        OBSERVATION.table: filter_entities_by_kind(
            existing_df, OBSERVATION.kind
        ).selectExpr(
            "entity_id AS id_observation",
            "cd_nom",
            "comments",
            "string(NULL) AS obs_comment",
            "parent_id AS id_base_visit",
        ),
    }
