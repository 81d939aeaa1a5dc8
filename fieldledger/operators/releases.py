"""Apply a new reference data release to the tables that depend on it.

Reference entries declare pending changes in ``new_id`` and ``withdrawn``. Each id is looked up once by its
current value, so remapping is not transitive: a chain of replacements advances only one step.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldledger.functions.text import first_matching_case
from fieldledger.functions.workflow import is_pending
from fieldledger.operators.joins import look_up
from fieldledger.operators.lists import (
    REFERENCE_COLUMNS,
    ReferenceLookup,
    get_reference_table,
)
from fieldledger.operators.updates import append_rows
from fieldledger.operators.validation import flag_dangling_references
from fieldledger.operators.vocabulary import (
    TermDefaults,
    default_term_id,
    id_literal,
    unpivot_term_columns,
)
from fieldledger.schemas import INPUT_TABLES, TERM_COLUMNS
from fieldledger.sources.tables import Tables

LINK_ID = "id_cor_dataset_site"

# Staging columns that block deletion of the entries they reference, keyed by entry kind.
BLOCKING_COLUMNS = {"dataset": "id_dataset", "person": "id_digitiser"}


class ChangeResult(NamedTuple):
    """An updated table and its change log."""

    table: DataFrame
    log: DataFrame


def _remap_ids(
    df: DataFrame, table_name: str, row_id: str, new_ids: Mapping[str, str]
) -> ChangeResult:
    updated = df.withColumns(
        {name: F.expr(f"coalesce({expr}, {name})") for name, expr in new_ids.items()}
    )
    change_structs = ", ".join(
        f"struct('{name}' AS column_name, {name} AS old_id, {expr} AS new_id)"
        for name, expr in new_ids.items()
    )
    # As a standalone filter, this predicate would make Spark infer constraints for every subset of the columns.
    has_changes = " OR ".join(f"{expr} != {name}" for name, expr in new_ids.items())
    changes_sql = f"IF({has_changes}, filter(array({change_structs}), cell -> cell.new_id != cell.old_id), NULL)"
    log = df.selectExpr(
        f"'{table_name}' AS table_name",
        f"{row_id} AS row_id",
        f"{changes_sql} AS changed",
    )
    return ChangeResult(
        updated.selectExpr(*INPUT_TABLES[table_name]),
        log.selectExpr("table_name", "row_id", "inline(changed)"),
    )


def remap_sighting_ids(sightings: DataFrame, tables: Tables) -> ChangeResult:
    """Remap the reference ids in sightings, logging one row per changed value."""
    lookup = ReferenceLookup(tables, REFERENCE_COLUMNS)
    new_ids = {name: lookup.new_id(name) for name in REFERENCE_COLUMNS}
    return _remap_ids(lookup.joined(sightings), "occurrence_staging", "fid", new_ids)


def remap_link_ids(links: DataFrame, tables: Tables) -> ChangeResult:
    """Remap the ids in dataset-area links, logging one row per changed value."""
    lookup = ReferenceLookup(tables, ["id_dataset"])
    new_ids = {"id_dataset": lookup.new_id("id_dataset"), "id_area": "area_new_id"}
    return _remap_ids(lookup.joined(links, LINK_ID), "dataset_sites", LINK_ID, new_ids)


def delete_sightings(sightings: DataFrame, tables: Tables) -> ChangeResult:
    """Delete sightings of withdrawn taxa, logging one row per deletion."""
    lookup = ReferenceLookup(tables, ["cd_nom"])
    joined = lookup.joined(sightings)
    is_deleted = F.expr(lookup.is_withdrawn("cd_nom"))
    log = joined.where(is_deleted).selectExpr(
        "'occurrence_staging' AS table_name",
        "fid AS row_id",
        "'taxon' AS cause",
        "cd_nom AS withdrawn_id",
    )
    return ChangeResult(joined.where(~is_deleted).selectExpr(*sightings.columns), log)


def delete_links(links: DataFrame, tables: Tables) -> ChangeResult:
    """Delete links to withdrawn datasets or areas, logging one row per deletion."""
    lookup = ReferenceLookup(tables, ["id_dataset"])
    cause = first_matching_case(
        {"dataset": lookup.is_withdrawn("id_dataset"), "area": "area_withdrawn"}
    )
    flagged = lookup.joined(links, LINK_ID).withColumn("cause", cause)
    log = flagged.where("cause IS NOT NULL").selectExpr(
        "'dataset_sites' AS table_name",
        f"{LINK_ID} AS row_id",
        "cause",
        "IF(cause = 'dataset', id_dataset, id_area) AS withdrawn_id",
    )
    return ChangeResult(flagged.where("cause IS NULL").select(*links.columns), log)


def clear_deleted_links(sightings: DataFrame, tables: Tables) -> DataFrame:
    """Null out references to withdrawn habitats and deleted surveys or occurrences, and add ``n_cleared``."""
    lookup = ReferenceLookup(tables, ["cd_hab"])
    flagged = lookup.joined(
        flag_dangling_references(
            sightings, tables.stored_surveys, tables.stored_occurrences
        )
    )
    clear_conditions = {
        "cd_hab": lookup.is_withdrawn("cd_hab"),
        "id_releve": "survey_is_gone",
        "id_occurrence": "occurrence_is_gone",
    }
    updates = {
        name: F.expr(f"IF({condition}, NULL, {name})")
        for name, condition in clear_conditions.items()
    }
    updates["n_cleared"] = F.expr(
        " + ".join(f"int({condition})" for condition in clear_conditions.values())
    )
    return flagged.withColumns(updates).selectExpr(*sightings.columns, "n_cleared")


def reset_withdrawn_terms(
    sightings: DataFrame, tables: Tables, defaults: TermDefaults
) -> ChangeResult:
    """Replace each withdrawn term with its column's default, logging one row per replaced value."""
    lookup = ReferenceLookup(tables, TERM_COLUMNS)
    resets = {
        name: F.when(F.expr(lookup.is_withdrawn(name)), id_literal(default)).otherwise(
            F.col(name)
        )
        for name, default in defaults.items()
    }
    updated = (
        lookup.joined(sightings).withColumns(resets).selectExpr(*sightings.columns)
    )
    withdrawn = tables.terms.where("withdrawn").select("id_nomenclature")
    affected_terms = look_up(
        unpivot_term_columns(sightings, ["fid"]),
        withdrawn,
        "id_nomenclature",
        "left_semi",
    )
    log = affected_terms.selectExpr("fid", "column_name", "id_nomenclature AS old_id")
    return ChangeResult(
        updated, log.withColumn("default_id", default_term_id(defaults))
    )


def blocked_deletes(sightings: DataFrame, tables: Tables) -> DataFrame:
    """Return withdrawn datasets and people that sightings still reference, with counts of the referencing rows."""

    def count_references(kind: str, column: str) -> DataFrame:
        withdrawn = (
            get_reference_table(tables, column).where("withdrawn").select("entry_id")
        )
        references = look_up(
            sightings.withColumnRenamed(column, "entry_id"),
            withdrawn,
            "entry_id",
            "left_semi",
        )
        return references.groupBy(F.lit(kind).alias("kind"), "entry_id").agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_pending()).alias("n_pending"),
            F.min("fid").alias("first_fid"),
        )

    return append_rows(
        *(count_references(kind, column) for kind, column in BLOCKING_COLUMNS.items())
    )


def apply_release(
    sightings: DataFrame, tables: Tables, defaults: TermDefaults
) -> DataFrame:
    """Apply all release rules, adding ``action`` (deleted, changed or same) and ``blocked``.

    Withdrawal takes precedence over id remapping.
    """
    lookup = ReferenceLookup(tables, REFERENCE_COLUMNS)
    fallbacks = {
        **{name: name for name in ("id_dataset", "id_digitiser", "cd_nom")},
        **{
            name: "NULL" if default is None else default
            for name, default in {"cd_hab": None, **defaults}.items()
        },
    }
    base_ids = ", ".join(
        f"IF({lookup.is_withdrawn(name)}, bigint({expr}), {name})"
        for name, expr in fallbacks.items()
    )
    remapped_ids = ", ".join(
        f"IF({lookup.is_withdrawn(name)}, NULL, {lookup.new_id(name)})"
        for name in fallbacks
    )
    action_cases = {
        "deleted": lookup.is_withdrawn("cd_nom"),
        "changed": f"_ids != array({', '.join(fallbacks)})",
    }
    updates = {
        **{name: F.expr(f"get(_ids, {index})") for index, name in enumerate(fallbacks)},
        "action": first_matching_case(action_cases, otherwise="same"),
        "blocked": F.expr(
            " OR ".join(map(lookup.is_withdrawn, BLOCKING_COLUMNS.values()))
        ),
    }
    new_ids = F.expr(
        f"zip_with(array({remapped_ids}), array({base_ids}), (moved, kept) -> coalesce(moved, kept))"
    )
    resolved = lookup.joined(sightings).withColumn("_ids", new_ids)
    return resolved.withColumns(updates).selectExpr(
        *sightings.columns, "action", "blocked"
    )


def apply_release_to_links(links: DataFrame, tables: Tables) -> DataFrame:
    """Delete links to withdrawn entries and remap the ids of the remaining links."""
    return remap_link_ids(delete_links(links, tables).table, tables).table
